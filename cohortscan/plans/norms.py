"""Severity norms from the cohort itself: where an EDSS ranks among patients of like duration or age.

The norms have the layout of the ``severity_norms`` table and can stand in for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Years of each scale; what lies outside counts as the nearest.
YEARS = {"duration": (1, 30), "age": (16, 80)}

#: A year is ranked together with so many years before and after it.
NEIGHBOURS = 2


def cohort_severity_norms(latest: DataFrame) -> DataFrame:
    """(scale, bucket, edss, score) from each patient's last irreversible EDSS.

    ``score`` is ten times the average rank of the EDSS among the patients of the
    years around ``bucket``, over their number plus one. Patients are counted by
    year and EDSS first, so ranks are running sums over a table that the
    calendar bounds, and no patient is repeated for the years around.
    """
    known = {"duration": F.when(F.col("dd_global") >= 1, F.col("dd_global")), "age": F.col("age_global")}
    years = [
        F.struct(
            F.lit(scale).alias("scale"),
            F.when(value.isNotNull(), F.greatest(F.lit(YEARS[scale][0]), F.least(F.lit(YEARS[scale][1]), F.floor(value).cast("int")))).alias("year"),
        )
        for scale, value in known.items()
    ]
    counts = (
        latest.where("iedss_global is not null")
        .select(F.inline(F.array(*years)), F.col("iedss_global").alias("edss"))
        .where("year is not null")
        .groupBy("scale", "year", "edss")
        .count()
    )
    limits = F.when(F.col("scale") == "age", F.array(*map(F.lit, YEARS["age"]))).otherwise(F.array(*map(F.lit, YEARS["duration"])))
    around = F.sequence(F.greatest(F.col("year") - NEIGHBOURS, limits[0]), F.least(F.col("year") + NEIGHBOURS, limits[1]))
    groups = counts.select("scale", F.explode(around).alias("bucket"), "edss", "count").groupBy("scale", "bucket", "edss").agg(F.sum("count").alias("count"))
    group = Window.partitionBy("scale", "bucket")
    up_to = F.sum("count").over(group.orderBy("edss").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rank = up_to - (F.col("count") - 1) / 2
    return groups.select("scale", "bucket", "edss", (10 * rank / (F.sum("count").over(group) + 1)).alias("score"))
