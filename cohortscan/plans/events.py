"""Relapse counts and treatment exposure per patient.

Episodes and drug courses are fact tables that may be heavily skewed towards
a few patients.  Both jobs aggregate before they join: episodes are first
counted per (patient, day) and drug courses are summed per patient, so the
per-patient cohort join only sees reduced rows.  Rows of a large table are
dealt out before they are aggregated, since a task that reads raw rows would
hold a result for nearly every patient it meets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.functions.dates import annualized_rate, days_between, days_to_seconds
from cohortscan.operators.relational import dealt, is_member, sorting_tasks

# Drug names (INN, as typed in the export) of high-efficacy disease-modifying treatments.
HIGH_EFFICACY_INN = (
    "CLADRIBINE",
    "NATALIZUMAB",
    "OCRELIZUMAB",
    "ALEMTUZUMAB",
    "OFATUMUMAB",
    "RITUXIMAB",
)

# Drug names of moderate-efficacy treatments, including the brand names and
# spellings that occur in the export.
MODERATE_EFFICACY_INN = (
    "INTERFERON BETA 1B",
    "INTERFERON BETA 1A",
    "PEGINTERFERON BETA-1A",
    "INF BETA 1A, IM",
    "AVONEX",
    "INF BETA 1A,SC",
    "BETAFERON",
    "INF BETA 1B",
    "REBIF",
    "INF BETA IA, IM",
    "TERIFLUNOMIDE",
    "GLATIRAMER_ACETATE",
    "FINGOLIMOD",
    "DIMETHYL FUMARATE",
    "SIPONIMOD",
    "TERIFULONOMIDA",
    "DIROXIMEL FUMARATE",
    "PONESIMOD",
)


def rr_phase_days(course: str = "disease_course") -> F.Column:
    """Length of the relapsing phase in days, chosen by the collapsed course."""
    c = F.col(course)
    return (
        F.when(c == "RR", days_between("ms_onset", "last_clinical_follow_up"))
        .when(c == "SP", days_between("ms_onset", "progression_onset"))
        .when(c == "PP", F.lit(0))
    )


def relapse_rate(cohort: DataFrame, episodes: DataFrame, *, count_unmatched: bool = True) -> DataFrame:
    """Relapses before progression, length of the relapsing phase and annualised rate.

    Each cohort patient is paired with each of their episodes; a patient
    without episodes forms one pair with no date.  Pairs count when the
    patient has no progression date, or when the episode is dated before it.
    With ``count_unmatched=True`` the episode-less pair counts too (so such a
    patient without progression has one relapse); with ``False`` it does not.
    """
    tasks = sorting_tasks(episodes)
    per_day = dealt(episodes, tasks, "patient_id", "date").groupBy("patient_id", "date").agg(F.count(F.lit(1)).alias("n"))
    people = cohort.select("patient_id", "disease_course", "ms_onset", "progression_onset", "last_clinical_follow_up")
    pairs = dealt(people, tasks, "patient_id").join(dealt(per_day, tasks, "patient_id"), "patient_id", "left")
    weight = F.coalesce(F.col("n"), F.lit(1 if count_unmatched else 0))
    counts = F.col("progression_onset").isNull() | (F.col("date") < F.col("progression_onset"))
    per_patient = pairs.groupBy("patient_id").agg(
        F.sum(F.when(counts, weight).otherwise(0)).cast("bigint").alias("relapse_count_until_progression"),
        F.max(rr_phase_days()).alias("rr_days"),
    )
    return per_patient.select(
        "patient_id",
        "relapse_count_until_progression",
        days_to_seconds("rr_days").alias("duration_of_rr_phase"),
        annualized_rate("relapse_count_until_progression", "rr_days").alias("arr_during_rr_phase"),
    )


def efficacy_class(inn: str = "inn") -> F.Column:
    """'high', 'moderate' or 'other' by exact, case-sensitive drug name; null names are 'other'."""
    c = F.col(inn)
    return (
        F.when(is_member(c, HIGH_EFFICACY_INN), F.lit("high"))
        .when(is_member(c, MODERATE_EFFICACY_INN), F.lit("moderate"))
        .otherwise(F.lit("other"))
    )


def treatment_exposure(courses: DataFrame) -> DataFrame:
    """Seconds on high, moderate and other drugs per treated patient.

    A class sums the lengths of its courses (overlaps and repeats add up),
    is 0 without such courses and null when any of them has no length.
    """
    cls = efficacy_class()
    aggs = []
    for name, out in (
        ("high", "time_on_high_efficacy_treatment"),
        ("moderate", "time_on_moderate_efficacy_treatment"),
        ("other", "time_on_other_treatments"),
    ):
        member = cls == name
        total = F.coalesce(F.sum(F.when(member, F.col("course_days"))), F.lit(0))
        unknown = F.count_if(member & F.col("course_days").isNull()) > 0
        aggs.append(days_to_seconds(F.when(~unknown, total)).alias(out))
    return dealt(courses, sorting_tasks(courses), "patient_id").groupBy("patient_id").agg(*aggs)


def first_high_efficacy_start(cohort: DataFrame, courses: DataFrame) -> DataFrame:
    """Earliest start of a high-efficacy course per cohort patient who had one."""
    firsts = (
        dealt(courses.filter(efficacy_class() == "high"), sorting_tasks(courses), "patient_id")
        .groupBy("patient_id")
        .agg(F.min("onset_date").alias("date_of_high_efficacy_trt_start"))
    )
    return firsts.join(cohort.select("patient_id"), "patient_id", "left_semi")
