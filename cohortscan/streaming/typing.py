"""Incremental typing of registry exports as new export files land.

Registry exports are delivered as files into a landing folder.  Instead of
retyping the whole history on every delivery, a Structured Streaming query
reads only the new files (with the export's declared schema), applies the
same typing projection as the batch ``clean_*`` jobs and appends the typed
rows to a Parquet table.  The checkpoint folder records which files were
processed, so a restarted query neither skips nor repeats a file.
"""

from __future__ import annotations

from collections.abc import Callable

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortscan.plans import cleaning
from cohortscan.sources.tables import RAW_SCHEMAS, REGISTRY_EXPORTS, table_path

# The typing projection of each export (the same functions as the batch jobs).
TYPERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "patient_registry": cleaning.clean_personal,
    "diagnosis_registry": cleaning.clean_diagnosis,
    "clinical_visits": cleaning.clean_visits,
    "relapse_episodes": cleaning.clean_episodes,
    "drug_courses": cleaning.clean_drug_courses,
    "hla_typing": cleaning.clean_genotypes,
    "biobank_samples": cleaning.clean_biobank,
}


def typed_stream(spark: SparkSession, table: str, landing: str, max_files_per_trigger: int = 64) -> DataFrame:
    """Streaming DataFrame of typed rows from Parquet export files in ``landing``."""
    raw = (
        spark.readStream.schema(RAW_SCHEMAS[table])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing)
    )
    return TYPERS[table](raw)


def start_typing(
    spark: SparkSession,
    table: str,
    landing: str,
    target: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start appending typed rows of ``table`` from ``landing`` to the Parquet folder ``target``.

    ``available_now`` processes every file present and stops (a scheduled
    batch run); otherwise the query keeps running with ``processing_time``.
    """
    writer = (
        typed_stream(spark, table, landing)
        .writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def type_exports(spark: SparkSession, folder: str, home: str) -> DataFrame:
    """Type the new files of all registry exports into tables under ``home`` and return all their rows.

    Each export has its own table and its own list of files done. ``export``
    names the table of a row; columns that a table lacks are null.
    """
    typed = []
    for table in REGISTRY_EXPORTS:
        # A pattern, as a table may be a folder of files or a single file; a stream takes a plain path for a folder.
        landing = table_path(folder, f"{{{table}}}")
        start_typing(spark, table, landing, f"{home}/{table}", f"{home}/_progress/{table}").awaitTermination()
        columns = TYPERS[table](spark.createDataFrame([], RAW_SCHEMAS[table])).schema
        typed.append(spark.read.schema(columns).parquet(f"{home}/{table}").select(F.lit(table).alias("export"), "*"))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), typed)
