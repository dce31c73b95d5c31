"""The genotyped study cohort and its descriptive tables.

``base_cohort`` keeps patients who are not on wait-and-see, attaches their
first diagnosis row and their first genotype typing, and derives onset age,
disease duration and the unordered DRB1 haplotype.  All "first row" picks
are map-side-combined aggregates, so no key is ever sorted in one task.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortscan.functions.cleaning import course_phase
from cohortscan.functions.dates import years_between
from cohortscan.functions.labels import allele_column_name, allele_label, allele_tag, unordered_pair
from cohortscan.operators.relational import first_by


def first_diagnosis(diagnosis: DataFrame) -> DataFrame:
    """Each patient's diagnosis row with the lowest export line."""
    return first_by(
        diagnosis, ["patient_id"], ["export_line"], ["ms_onset", "progression_onset", "disease_course"]
    )


def first_typing(genotypes: DataFrame) -> DataFrame:
    """Each local id's typing with the lowest sheet row, alleles kept even if null."""
    typed = genotypes.filter(F.col("codi_edm").isNotNull())
    return first_by(typed, ["codi_edm"], ["row_no"], ["drb1_allele_1", "drb1_allele_2"])


def base_cohort(personal: DataFrame, diagnosis: DataFrame, genotypes: DataFrame) -> DataFrame:
    """Genotyped, non-wait-and-see patients with diagnosis and DRB1 alleles."""
    iedss = [c for c in personal.columns if re.fullmatch(r"irreversible_dss_[0-9]+", c)]
    people = personal.filter(F.col("wait_and_see") == F.lit(False)).select(
        "patient_id",
        F.col("local_identifier").alias("edmus_local_id"),
        F.col("other_identifier").alias("nhc"),
        "gender",
        "last_clinical_follow_up",
        "date_of_birth",
        *[F.col(c).alias(c.replace("irreversible_dss_", "date_of_iedss_")) for c in iedss],
    )
    diag = first_diagnosis(diagnosis).withColumn("disease_course", course_phase("disease_course"))
    typing = first_typing(genotypes)
    cohort = people.join(diag, "patient_id", "left").join(
        typing, people["edmus_local_id"] == typing["codi_edm"], "inner"
    )
    return cohort.select(
        *people.columns,
        "ms_onset",
        "disease_course",
        "progression_onset",
        years_between("date_of_birth", "ms_onset").alias("age_at_onset"),
        years_between("ms_onset", "last_clinical_follow_up").alias("disease_duration"),
        "drb1_allele_1",
        "drb1_allele_2",
        unordered_pair("drb1_allele_1", "drb1_allele_2").alias("drb1_haplotype"),
    )


#: Why a registry patient is left out, in the order in which the reasons are tried.
ATTRITION = ("wait_and_see", "wait_and_see_unknown", "no_local_identifier", "not_genotyped", "allele_missing", "analysed")


def cohort_attrition(personal: DataFrame, genotypes: DataFrame) -> DataFrame:
    """Registry patients by the first reason that keeps them out of the cohort or the allele analysis."""
    typing = first_typing(genotypes)
    people = personal.select("wait_and_see", "local_identifier").join(
        typing, F.col("local_identifier") == typing["codi_edm"], "left"
    )
    stage = (
        F.when(F.col("wait_and_see"), 1)
        .when(F.col("wait_and_see").isNull(), 2)
        .when(F.col("local_identifier").isNull(), 3)
        .when(F.col("codi_edm").isNull(), 4)
        .when(F.col("drb1_allele_1").isNull() | F.col("drb1_allele_2").isNull(), 5)
        .otherwise(6)
    )
    # One pass counts every reason, also those that no patient has.
    counts = people.select(stage.alias("at")).agg(
        *[F.count_if(F.col("at") == i).alias(reason) for i, reason in enumerate(ATTRITION, 1)]
    )
    rows = [F.struct(F.lit(i).alias("stage"), F.lit(r).alias("reason"), F.col(r).alias("patients")) for i, r in enumerate(ATTRITION, 1)]
    return counts.select(F.inline(F.array(*rows)))


def observed_alleles(cohort: DataFrame) -> DataFrame:
    """Distinct non-null DRB1 allele groups of the cohort with their labels."""
    alleles = (
        cohort.select(F.explode(F.array("drb1_allele_1", "drb1_allele_2")).alias("allele"))
        .filter(F.col("allele").isNotNull())
        .distinct()
    )
    return alleles.select(
        "allele",
        allele_tag("allele").alias("tag"),
        allele_column_name("allele").alias("column_name"),
        allele_label("allele").alias("label"),
    )


def haplotype_counts(cohort: DataFrame) -> DataFrame:
    """Patients per unordered haplotype (null is its own group) and their share."""
    counts = cohort.groupBy("drb1_haplotype").agg(F.count(F.lit(1)).alias("patients"))
    # The grouped table has one row per haplotype, so a global window over it is small.
    total = F.sum("patients").over(Window.partitionBy())
    return counts.withColumn("share", F.col("patients") / total)


def cohort_profile(cohort: DataFrame, relapses: DataFrame) -> DataFrame:
    """Patient counts and mean onset age, duration and relapse rate per course and gender."""
    joined = cohort.select("patient_id", "disease_course", "gender", "age_at_onset", "disease_duration").join(
        relapses.select("patient_id", "arr_during_rr_phase"), "patient_id", "left"
    )
    return joined.groupBy("disease_course", "gender").agg(
        F.count(F.lit(1)).alias("patients"),
        F.avg("age_at_onset").alias("mean_age_at_onset"),
        F.avg("disease_duration").alias("mean_disease_duration"),
        F.avg("arr_during_rr_phase").alias("mean_arr"),
        F.count("arr_during_rr_phase").alias("with_arr"),
    )
