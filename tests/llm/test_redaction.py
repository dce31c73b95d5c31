"""Redaction goes by row: ids may be missing or repeated. All secrets are invented for the test."""

from __future__ import annotations

from cohortscan.llm import secret_scan


def test_each_row_is_changed_by_its_own_secrets(spark):
    texts = {
        1: (7, "password=hunter22 is here", "[SECRET] is here"),
        2: (7, "other text entirely, no secret at all", "other text entirely, no secret at all"),
        3: (None, "token: abcdef99!", "[SECRET]!"),
        4: (None, None, None),
        5: (9, "", ""),
    }
    rows = [(doc, text, "src", 0 if text is None else len(text), row, "mine") for row, (doc, text, _) in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int, row int, secrets string")
    clean = secret_scan.redact(docs)
    assert clean.schema == docs.schema
    for r in clean.collect():
        assert (r.doc_id, r.text, r.secrets) == (texts[r.row][0], texts[r.row][2], "mine")
        assert r.n_chars == len(r.text or "")
