"""Allele dosage, genetic encodings and allele frequencies.

The set of observed DRB1 allele groups is the only thing brought to the
driver: it names the columns of the wide dosage table, and it is bounded by
the allele nomenclature, which is checked before use.  Every per-patient
table is then a projection (``(a1 == v) + (a2 == v)`` for each allele ``v``)
with no join and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.functions.labels import copies_of, count_column_of
from cohortscan.plans.cohort import observed_alleles

# Upper bound on distinct allele groups that may become columns or literals.
MAX_ALLELES = 5000

ENCODINGS = ("has_allele", "is_homozigous", "allele_count")


def allele_list(cohort: DataFrame) -> list[int]:
    """Sorted observed alleles of the cohort (a bounded, aggregated result)."""
    values = observed_alleles(cohort).select("allele").limit(MAX_ALLELES + 1).collect()
    if len(values) > MAX_ALLELES:
        raise ValueError(f"more than {MAX_ALLELES} distinct allele groups; check the typing cleanup")
    return sorted(r["allele"] for r in values)


def fully_typed(cohort: DataFrame) -> DataFrame:
    """Cohort patients with both DRB1 alleles known."""
    return cohort.filter(F.col("drb1_allele_1").isNotNull() & F.col("drb1_allele_2").isNotNull())


def allele_dosage(cohort: DataFrame, alleles: list[int]) -> DataFrame:
    """(patient, allele, copies) for every fully typed patient and every observed allele."""
    if not alleles:
        empty = F.lit(None).cast("int")
        return fully_typed(cohort).filter(F.lit(False)).select(
            "patient_id", empty.alias("allele"), empty.alias("allele_count")
        )
    return (
        fully_typed(cohort)
        .select("patient_id", "drb1_allele_1", "drb1_allele_2",
                F.explode(F.array(*[F.lit(a) for a in alleles])).alias("allele"))
        .select("patient_id", "allele",
                copies_of("drb1_allele_1", "drb1_allele_2", F.col("allele")).alias("allele_count"))
    )


def dosage_columns(alleles: list[int]) -> list[F.Column]:
    """``drb1_NN_count`` columns; null when either allele of the patient is unknown."""
    return [
        copies_of("drb1_allele_1", "drb1_allele_2", a).alias(count_column_of(a)) for a in alleles
    ]


def allele_dosage_wide(cohort: DataFrame, alleles: list[int]) -> DataFrame:
    """One row per fully typed patient with one copy-count column per allele."""
    return fully_typed(cohort).select("patient_id", *dosage_columns(alleles))


def genetic_encodings(dosage: DataFrame) -> DataFrame:
    """Carrier, homozygote and copy-count groupings of each dosage row."""
    n = F.col("allele_count")
    levels = F.array(
        F.struct(F.lit("has_allele").alias("encoding"), (n > 0).cast("int").alias("level")),
        F.struct(F.lit("is_homozigous").alias("encoding"), (n == 2).cast("int").alias("level")),
        F.struct(F.lit("allele_count").alias("encoding"), n.alias("level")),
    )
    return dosage.select("patient_id", "allele", F.inline(levels))


def allele_frequencies(cohort: DataFrame) -> DataFrame:
    """Carrier, homozygote and copy counts and frequencies per observed allele.

    Computed from the two typed alleles of each patient (at most two rows
    per patient) instead of the full patient-by-allele dosage table, so the
    work does not grow with the number of alleles.  Alleles that only occur
    in patients missing their other allele appear with zero carriers.
    """
    typed = fully_typed(cohort)
    carried = typed.select(
        F.explode(F.array_distinct(F.array("drb1_allele_1", "drb1_allele_2"))).alias("allele"),
        "drb1_allele_1",
        "drb1_allele_2",
    ).select("allele", copies_of("drb1_allele_1", "drb1_allele_2", F.col("allele")).alias("copies"))
    per_allele = carried.groupBy("allele").agg(
        F.count(F.lit(1)).alias("carriers"),
        F.count_if(F.col("copies") == 2).alias("homozygotes"),
        F.sum("copies").cast("bigint").alias("copies"),
    )
    patients = typed.agg(F.count(F.lit(1))).scalar()
    out = observed_alleles(cohort).select("allele").join(per_allele, "allele", "left")
    return out.select(
        "allele",
        patients.alias("patients"),
        F.coalesce("carriers", F.lit(0)).cast("bigint").alias("carriers"),
        F.coalesce("homozygotes", F.lit(0)).cast("bigint").alias("homozygotes"),
        F.coalesce("copies", F.lit(0)).cast("bigint").alias("copies"),
    ).select(
        "*",
        # Null where no patient has both alleles typed.
        F.try_divide("copies", 2 * F.col("patients")).alias("allele_frequency"),
        F.try_divide("carriers", "patients").alias("carrier_frequency"),
    )
