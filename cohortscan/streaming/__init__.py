"""Streaming ingest: typing export files incrementally as they land."""
