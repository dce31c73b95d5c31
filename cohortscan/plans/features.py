"""The one-row-per-patient feature table and its survival endpoints.

Every side table joined here has at most one row per patient and is keyed by
``patient_id``, so the chain of left joins never adds or loses a cohort
patient; Spark plans the joins (broadcasting only sides it has measured as
small) and reuses the ``patient_id`` partitioning across them.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.functions.dates import DAYS_PER_YEAR, days_between
from cohortscan.plans.disability import DSS_LEVELS
from cohortscan.plans.genetics import dosage_columns
from cohortscan.functions.labels import count_column_of
from cohortscan.operators.relational import dealt, sorting_tasks

RELAPSE_COLUMNS = ("relapse_count_until_progression", "duration_of_rr_phase", "arr_during_rr_phase")
EXPOSURE_COLUMNS = (
    "time_on_high_efficacy_treatment",
    "time_on_moderate_efficacy_treatment",
    "time_on_other_treatments",
)
SEVERITY_COLUMNS = (
    "armss_global",
    "iedss_global",
    "iedss_rr_phase",
    "armss_rr_phase",
    "msss_global",
    "msss_rr_phase",
)

#: Patients that one task should join at most: it sorts all side tables, whose memory adds up.
JOINED_PATIENTS = 200_000

# Survival endpoints: a date column of the feature table whose presence is the event.
ENDPOINTS = (
    "date_of_first_dss_3",
    "date_of_first_dss_6",
    "date_of_iedss_3",
    "date_of_iedss_6",
    "progression_onset",
    "date_of_high_efficacy_trt_start",
)


def patient_features(
    cohort: DataFrame,
    milestones: DataFrame,
    relapses: DataFrame,
    exposure: DataFrame,
    first_high: DataFrame,
    severity: DataFrame,
    alleles: Sequence[int],
    levels: Sequence[int] = DSS_LEVELS,
) -> DataFrame:
    """Assemble the feature table, one row per cohort patient.

    ``milestones`` is the wide milestone table and ``severity`` the latest
    irreversible EDSS with its severity scores; allele counts are computed
    from the cohort's own allele columns.  Two-digit allele columns follow
    the haplotype, longer ones go last.
    """
    people = dealt(cohort, sorting_tasks(cohort, JOINED_PATIENTS), "patient_id")
    side = (
        people.join(milestones, "patient_id", "left")
        .join(relapses.select("patient_id", *RELAPSE_COLUMNS), "patient_id", "left")
        .join(exposure.select("patient_id", *EXPOSURE_COLUMNS), "patient_id", "left")
        .join(first_high.select("patient_id", "date_of_high_efficacy_trt_start"), "patient_id", "left")
        .join(severity.select("patient_id", *SEVERITY_COLUMNS), "patient_id", "left")
    )
    iedss_dates = [c for c in cohort.columns if re.fullmatch(r"date_of_iedss_[0-9]+", c)]
    short = [a for a in alleles if len(count_column_of(a)) == len("drb1_00_count")]
    long_ = [a for a in alleles if a not in short]
    ordered = [
        "patient_id",
        "edmus_local_id",
        "nhc",
        "gender",
        "last_clinical_follow_up",
        "date_of_birth",
        *[f"date_of_first_dss_{k}" for k in levels],
        *iedss_dates,
        "ms_onset",
        "disease_course",
        "progression_onset",
        "age_at_onset",
        "disease_duration",
        "drb1_allele_1",
        "drb1_allele_2",
        "drb1_haplotype",
    ]
    return side.select(
        *ordered,
        *dosage_columns(short),
        *RELAPSE_COLUMNS,
        *EXPOSURE_COLUMNS,
        "date_of_high_efficacy_trt_start",
        *SEVERITY_COLUMNS,
        *dosage_columns(long_),
    )


def time_to_event(features: DataFrame, endpoints: Sequence[str] = ENDPOINTS) -> DataFrame:
    """Six rows per patient: event flag and time from onset for each endpoint.

    The event is the endpoint date being present; the time runs from MS
    onset to that date, else to the last follow-up.  Negative times and
    events after follow-up are kept.
    """
    entries = F.array(
        *[F.struct(F.lit(e).alias("endpoint"), F.col(e).alias("end_date")) for e in endpoints]
    )
    long = features.select("patient_id", "ms_onset", "last_clinical_follow_up", F.inline(entries))
    event = F.col("end_date").isNotNull()
    days = days_between("ms_onset", F.coalesce("end_date", "last_clinical_follow_up"))
    return long.select(
        "patient_id",
        "endpoint",
        event.alias("event"),
        days.alias("duration_days"),
        (days / F.lit(DAYS_PER_YEAR)).alias("duration_years"),
    )
