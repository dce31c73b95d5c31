"""Labels for DRB1 allele groups and haplotypes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def allele_tag(allele: Column | str) -> Column:
    """Allele number as text, zero-padded to at least two digits (3 gives '03')."""
    a = _col(allele)
    return F.when(a.isNotNull(), F.format_string("%02d", a))


def allele_column_name(allele: Column | str) -> Column:
    """Wide-table column holding the copies of an allele, such as drb1_03_count."""
    return F.concat(F.lit("drb1_"), allele_tag(allele), F.lit("_count"))


def allele_label(allele: Column | str) -> Column:
    """Display label of an allele, such as hla-drb1*03."""
    return F.concat(F.lit("hla-drb1*"), allele_tag(allele))


def tag_of(allele: int) -> str:
    """Python twin of :func:`allele_tag` for building column names."""
    return "%02d" % allele


def count_column_of(allele: int) -> str:
    """Python twin of :func:`allele_column_name`."""
    return f"drb1_{tag_of(allele)}_count"


def unordered_pair(a: Column | str, b: Column | str) -> Column:
    """'low/high' of two integers in numeric order; null if either is null."""
    x, y = _col(a), _col(b)
    return F.when(
        x.isNotNull() & y.isNotNull(),
        F.concat(F.least(x, y).cast("string"), F.lit("/"), F.greatest(x, y).cast("string")),
    )


def copies_of(first: Column | str, second: Column | str, allele: Column | int) -> Column:
    """Copies (0, 1 or 2) of ``allele`` among two typed alleles; null if either is null."""
    v = allele if isinstance(allele, Column) else F.lit(allele)
    x, y = _col(first), _col(second)
    return (x == v).cast("int") + (y == v).cast("int")
