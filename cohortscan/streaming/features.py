"""Disability features of the cohort, kept up to date as visit files land.

A streaming query reads only new files. Of each patient's day it keeps the few
visits that can decide a feature, now or after any later delivery; reducing them
again changes nothing, so deliveries may come in any order, be split in any way
and be repeated after a failure. The features follow from the kept visits by the
same steps as in the batch jobs. New versions are published while files are taken
in, ever more of them from one version to the next, and at the end of each run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscan.operators.relational import sorting_tasks
from cohortscan.plans import disability
from cohortscan.session import stored
from cohortscan.sources import writers
from cohortscan.sources.tables import table_path
from cohortscan.streaming.typing import typed_stream

_KEPT = "patient_id long, date date, export_line long, dss_entered double, edss_entered double"


def deciding_visits(visits: DataFrame) -> DataFrame:
    """The scores of each patient's day that can decide a milestone or the irreversible EDSS.

    These are the first visit at or above each DSS level, the first one with an
    EDSS and the one with the lowest EDSS: a dozen rows a day at most, however
    many visits there are.
    """
    dss, edss = F.col("dss_entered"), F.col("edss_entered")
    no_score = F.lit(None).cast("double")
    reached = [F.min(F.when(dss >= k, F.struct("export_line", dss.alias("dss"), no_score.alias("edss")))) for k in disability.DSS_LEVELS]
    first = F.min(F.when(edss.isNotNull(), F.struct("export_line", no_score.alias("dss"), edss.alias("edss"))))
    lowest = F.min(F.when(edss.isNotNull(), F.struct(edss.alias("edss"), "export_line")))
    days = visits.where("date is not null").groupBy("patient_id", "date").agg(F.array(*reached, first).alias("kept"), lowest.alias("lowest"))
    low = F.struct(F.col("lowest.export_line").alias("export_line"), no_score.alias("dss"), F.col("lowest.edss").alias("edss"))
    every = F.array_distinct(F.filter(F.concat("kept", F.array(low)), lambda v: v["export_line"].isNotNull()))
    rows = days.select("patient_id", "date", F.inline(every))
    return rows.withColumnsRenamed({"dss": "dss_entered", "edss": "edss_entered"})


def disability_features(cohort: DataFrame, visits: DataFrame) -> DataFrame:
    """One row per cohort patient: milestone dates, and the last irreversible EDSS overall and in the relapsing phase."""
    latest = disability.latest_irreversible_edss(cohort, disability.irreversible_edss(cohort, visits), sorting_tasks(visits))
    people = cohort.select("patient_id").join(disability.milestone_dates(visits), "patient_id", "left")
    return people.join(latest.select("patient_id", "iedss_global", "iedss_rr_phase"), "patient_id", "left")


def follow_visits(cohort: DataFrame, folder: str, home: str, files_at_once: int = 64) -> DataFrame:
    """Take in the visit files that have landed since the last run, and return the features of all visits so far.

    ``home`` holds the kept visits, the list of files done and the published
    versions of the features. A later run with the same ``home`` goes on from there.
    """
    spark: SparkSession = cohort.sparkSession
    published = []

    def publish() -> str:
        known = spark.read.schema(_KEPT).parquet(f"{home}/visits")
        return writers.publish(disability_features(cohort, stored(deciding_visits(known))), f"{home}/features")

    def take_in(batch: DataFrame, number: int) -> None:
        deciding_visits(batch).write.mode("append").parquet(f"{home}/visits")
        # A version reads all kept visits. One after every batch would cost the square of the batches, so the gaps double.
        published.append(publish() if (number + 1).bit_count() == 1 else None)

    # A pattern, as the table may be a folder of files or a single file; a stream takes a plain path for a folder.
    visits = typed_stream(spark, "clinical_visits", table_path(folder, "{clinical_visits}"), files_at_once)
    query = visits.writeStream.foreachBatch(take_in).option("checkpointLocation", f"{home}/_progress").trigger(availableNow=True).start()
    query.awaitTermination()
    if not published:
        # No new visits, but the cohort may have changed.
        spark.createDataFrame([], _KEPT).write.mode("append").parquet(f"{home}/visits")
    return spark.read.parquet(published[-1] if published and published[-1] else publish())
