"""Header normalisation and regex renames.

Column names are schema metadata, so they are rewritten on the driver with
plain Python string functions; no data moves.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import DataFrame


def normalize_name(name: str) -> str:
    """Snake-case a raw header.

    In order: lower-case; put ``_`` before the first character unless it is
    a-z; replace each run of characters outside a-z and 0-9 by one ``_``;
    remove trailing ``_``.  Accented letters are replaced, not folded, so
    'Año' gives 'a_o'.  The mapping is idempotent.
    """
    s = name.lower()
    s = re.sub(r"^([^a-z])", r"_\1", s)
    s = re.sub(r"[^a-z0-9]+", "_", s)
    return re.sub(r"_+$", "", s)


def header_mapping(names: list[str]) -> list[tuple[str, str, bool]]:
    """(name_in, name_out, valid) for each header; invalid when empty or clashing."""
    outs = [normalize_name(n) for n in names]
    seen = Counter(outs)
    return [(n, o, bool(o) and seen[o] == 1) for n, o in zip(names, outs)]


def normalize_names(df: DataFrame) -> DataFrame:
    """Rename every column to its normalised name; raise on empty or duplicate names."""
    mapping = header_mapping(df.columns)
    bad = [(n, o) for n, o, ok in mapping if not ok]
    if bad:
        raise ValueError(f"headers that normalise to empty or clashing names: {bad}")
    return df.toDF(*[o for _, o, _ in mapping])


def rename_columns(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    """Regex-rename every matching column (for example ``^fc_`` to '')."""
    renames = {c: re.sub(pattern, replacement, c) for c in df.columns}
    renames = {k: v for k, v in renames.items() if k != v}
    return df.withColumnsRenamed(renames) if renames else df
