"""Relational building blocks shared by the cohort jobs.

"First row per key" is written as an aggregate of ``min(struct(order...,
values...))`` rather than a ``row_number`` window: the aggregate combines
map-side, so a key holding a large share of the rows costs one partial row
per task instead of one giant sorted partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Rows that one task should sort at most; keys that hold more stay together.
SORTED_ROWS = 1_000_000


def sorting_tasks(df: DataFrame, rows: int | None = None) -> list[int]:
    """The number of tasks to deal the rows of ``df`` over before a sort, for ``repartition``; empty for Spark's own choice.

    A task gets about ``rows`` rows, by default :data:`SORTED_ROWS`.

    Spark merges tasks until their compressed rows reach a fixed size, and never
    makes more than ``spark.sql.shuffle.partitions``, so tasks of a large table
    sort many million rows each.
    """
    spark = df.sparkSession
    tasks = -(-df.count() // (rows or SORTED_ROWS))
    if tasks <= spark.sparkContext.defaultParallelism:
        return []
    return [max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))]


def dealt(df: DataFrame, tasks: Sequence[int], *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` over what :func:`sorting_tasks` gives; as it is where that leaves the choice to Spark."""
    return df.repartition(*tasks, *keys) if tasks else df


def first_by(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    *,
    latest: bool = False,
) -> DataFrame:
    """One row per ``keys``: the values of the row that sorts first by ``order``.

    With ``latest=True`` the row that sorts last is kept instead.  Null
    order values sort first for ``min`` and last for ``max``; callers that
    need another null rule filter or coalesce the order columns first.
    """
    packed = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)], *[F.col(v) for v in values])
    agg = F.max(packed) if latest else F.min(packed)
    return df.groupBy(*keys).agg(agg.alias("_first")).select(*keys, *[F.col(f"_first.{v}").alias(v) for v in values])


def lookup_first(
    left: DataFrame,
    left_key: str,
    right: DataFrame,
    right_key: str,
    order: str,
    value: str,
    out: str,
) -> DataFrame:
    """Translate ``left_key`` through ``right``: the ``value`` of the lowest-``order`` match.

    Null keys match the null-key row of ``right`` with the lowest order.
    Every left row appears exactly once; no match gives null.  The right
    side is reduced to one row per key before the join, so the join can
    never duplicate left rows.
    """
    firsts = first_by(right, [right_key], [order], [value]).withColumnRenamed(right_key, "_rk")
    joined = left.join(firsts, left[left_key].eqNullSafe(firsts["_rk"]), "left")
    return joined.drop("_rk").withColumnRenamed(value, out) if value != out else joined.drop("_rk")


def restrict_to(facts: DataFrame, members: DataFrame, on: str = "patient_id") -> DataFrame:
    """Rows of ``facts`` whose key appears in ``members``, never duplicated."""
    return facts.join(members.select(on), on, "left_semi")


def is_member(c: Column, values: Sequence[str]) -> Column:
    """Exact, case-sensitive membership where null counts as not a member."""
    return F.coalesce(c.isin(list(values)), F.lit(False))
