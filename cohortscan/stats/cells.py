"""Comparison cells of the association scan and their value histograms.

A *cell* is (allele, encoding, outcome).  Its rows are the fully typed
patients with a non-null outcome, grouped into levels by the encoding of
their copies of the allele:

* ``has_allele``: 1 for carriers, 0 otherwise;
* ``is_homozigous``: 1 for two copies, 0 otherwise;
* ``allele_count``: the number of copies (0, 1 or 2).

Every test in the scan needs only the multiset of outcome values per level,
so the scan works on *level histograms* ``(cell, level, value, n)`` rather
than on patient rows.  They are built without a patient-by-allele product:
each patient contributes one row per outcome to the overall histogram and
at most two rows (its own alleles) to the carrier histogram; the count-0
level is the overall histogram minus the carriers.  Histograms are bounded
by the distinct outcome values, not by the number of patients, and all of
them are map-side-combined aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscan.functions.dates import DAYS_PER_YEAR, days_between
from cohortscan.functions.labels import copies_of
from cohortscan.plans.features import ENDPOINTS

MEANS_OUTCOMES = ("disease_duration", "time_on_high_efficacy_treatment", "time_on_moderate_efficacy_treatment")
PROPS_OUTCOMES = ("gender", "disease_course")
LREG_OUTCOMES = (
    "age_at_onset",
    "arr_during_rr_phase",
    "msss_global",
    "armss_global",
    "msss_rr_phase",
    "armss_rr_phase",
)
COX_OUTCOMES = ENDPOINTS

FAMILIES = {"means": MEANS_OUTCOMES, "props": PROPS_OUTCOMES, "lreg": LREG_OUTCOMES, "cox": COX_OUTCOMES}

CELL = ("allele", "encoding", "outcome")
A1, A2 = "drb1_allele_1", "drb1_allele_2"


def typed_patients(features: DataFrame) -> DataFrame:
    """Feature-table patients with both alleles known (the scan population)."""
    return features.filter(F.col(A1).isNotNull() & F.col(A2).isNotNull())


def _stack(typed: DataFrame, outcomes: Sequence[str], value: str, cast: str) -> DataFrame:
    entries = F.array(*[F.struct(F.lit(o).alias("outcome"), F.col(o).cast(cast).alias(value)) for o in outcomes])
    return typed.select(A1, A2, F.inline(entries)).filter(F.col(value).isNotNull())


def numeric_values(typed: DataFrame, outcomes: Sequence[str]) -> DataFrame:
    """(alleles, outcome, value) for each non-null numeric outcome of each patient."""
    return _stack(typed, outcomes, "value", "double")


def category_values(typed: DataFrame, outcomes: Sequence[str]) -> DataFrame:
    """(alleles, outcome, category) for each non-null categorical outcome."""
    return _stack(typed, outcomes, "category", "string")


def survival_values(typed: DataFrame, endpoints: Sequence[str] = COX_OUTCOMES) -> DataFrame:
    """(alleles, outcome, duration_days, event) per endpoint; null durations dropped."""
    entries = F.array(*[F.struct(F.lit(e).alias("outcome"), F.col(e).alias("end_date")) for e in endpoints])
    long = typed.select(A1, A2, "ms_onset", "last_clinical_follow_up", F.inline(entries))
    days = days_between("ms_onset", F.coalesce("end_date", "last_clinical_follow_up"))
    return long.select(
        A1, A2, "outcome", days.alias("duration_days"), F.col("end_date").isNotNull().alias("event")
    ).filter(F.col("duration_days").isNotNull())


def _encoded(n0: Column, n1: Column, n2: Column) -> Column:
    """(encoding, level, n) entries from the counts at 0, 1 and 2 copies."""
    return F.array(
        F.struct(F.lit("has_allele").alias("encoding"), F.lit(0).alias("level"), n0.alias("n")),
        F.struct(F.lit("has_allele").alias("encoding"), F.lit(1).alias("level"), (n1 + n2).alias("n")),
        F.struct(F.lit("is_homozigous").alias("encoding"), F.lit(0).alias("level"), (n0 + n1).alias("n")),
        F.struct(F.lit("is_homozigous").alias("encoding"), F.lit(1).alias("level"), n2.alias("n")),
        F.struct(F.lit("allele_count").alias("encoding"), F.lit(0).alias("level"), n0.alias("n")),
        F.struct(F.lit("allele_count").alias("encoding"), F.lit(1).alias("level"), n1.alias("n")),
        F.struct(F.lit("allele_count").alias("encoding"), F.lit(2).alias("level"), n2.alias("n")),
    )


def level_histogram(values: DataFrame, keys: Sequence[str], alleles: Sequence[int]) -> DataFrame:
    """(allele, encoding, level, outcome, *keys, n) for every observed allele.

    ``values`` holds one row per patient and outcome with the patient's two
    alleles.  Levels with no rows are omitted.
    """
    keys = list(keys)
    total = values.groupBy("outcome", *keys).agg(F.count(F.lit(1)).alias("n_all"))
    carriers = (
        values.select(
            F.explode(F.array_distinct(F.array(A1, A2))).alias("allele"), A1, A2, "outcome", *keys
        )
        .withColumn("copies", copies_of(A1, A2, F.col("allele")))
        .groupBy("allele", "outcome", *keys)
        .agg(
            F.count_if(F.col("copies") == 1).alias("n1"),
            F.count_if(F.col("copies") == 2).alias("n2"),
        )
    )
    per_allele = total.select(F.explode(F.array(*[F.lit(a) for a in alleles])).alias("allele"), "*")
    joined = per_allele.join(carriers, ["allele", "outcome", *keys], "left")
    n1 = F.coalesce("n1", F.lit(0)).cast("bigint")
    n2 = F.coalesce("n2", F.lit(0)).cast("bigint")
    n0 = F.col("n_all") - n1 - n2
    return (
        joined.select("allele", "outcome", *keys, F.inline(_encoded(n0, n1, n2)))
        .filter(F.col("n") > 0)
        .select("allele", "encoding", "level", "outcome", *keys, "n")
    )


def encoding_levels(typed: DataFrame, alleles: Sequence[int]) -> DataFrame:
    """(allele, encoding, level, patients) for levels held by at least one typed patient."""
    one = typed.select(F.lit("_").alias("outcome"), A1, A2)
    hist = level_histogram(one, [], alleles)
    return hist.select("allele", "encoding", "level", F.col("n").alias("patients"))


def scan_encodings(levels: DataFrame) -> DataFrame:
    """(allele, encoding, levels) for encodings with at least two levels; others have no cells."""
    return levels.groupBy("allele", "encoding").agg(F.count(F.lit(1)).alias("levels")).filter(F.col("levels") >= 2)


def restrict_to_scan(hist: DataFrame, encodings: DataFrame) -> DataFrame:
    """Keep histogram rows of encodings that form cells (a small, bounded join side)."""
    return hist.join(encodings.select("allele", "encoding"), ["allele", "encoding"], "left_semi")


def family_of(outcome: Column) -> Column:
    out = None
    for family, outcomes in FAMILIES.items():
        out = (F.when if out is None else out.when)(outcome.isin(list(outcomes)), F.lit(family))
    return out


def duration_years(days: Column) -> Column:
    return days.cast("double") / F.lit(DAYS_PER_YEAR)


def spread_cells(df: DataFrame) -> DataFrame:
    """Hash-partition rows by cell over all task slots before a per-cell pandas step.

    Per-cell tables are small, so adaptive execution would otherwise pack
    every cell into one task and run the Python work serially.  A repartition
    with an explicit count is kept as is, and it already satisfies the
    grouping that follows, so this adds no second shuffle.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(1, slots), *CELL)
