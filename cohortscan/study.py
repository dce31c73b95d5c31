"""One study: the raw exports of a folder and every table derived from them.

``Study`` wires the cleaning, cohort and feature steps together lazily.  Each
property returns an un-executed DataFrame (cached on the instance only as a
plan), so a job pulls in exactly the steps it needs and Spark optimises them
as one plan.  Two steps are eager: the cohort, a one-row-per-patient table
that almost every job reads, is checkpointed once; and the list of observed
alleles, a bounded aggregate, names the dosage columns.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cohortscan.operators.relational import sorting_tasks
from cohortscan.plans import cleaning, cohort, disability, events, features, genetics
from cohortscan.session import ship, stored
from cohortscan.sources.tables import RegistryTables


class Study:
    """Lazy tables of one registry snapshot stored under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.raw = RegistryTables(spark, folder)
        ship(spark)

    # Typed exports ---------------------------------------------------------

    @cached_property
    def personal(self) -> DataFrame:
        return cleaning.clean_personal(self.raw.patient_registry)

    @cached_property
    def diagnosis(self) -> DataFrame:
        return cleaning.clean_diagnosis(self.raw.diagnosis_registry)

    @cached_property
    def visits(self) -> DataFrame:
        return cleaning.clean_visits(self.raw.clinical_visits)

    @cached_property
    def episodes(self) -> DataFrame:
        return cleaning.clean_episodes(self.raw.relapse_episodes)

    @cached_property
    def courses(self) -> DataFrame:
        return cleaning.clean_drug_courses(self.raw.drug_courses)

    @cached_property
    def genotypes(self) -> DataFrame:
        return cleaning.clean_genotypes(self.raw.hla_typing)

    @cached_property
    def biobank(self) -> DataFrame:
        return cleaning.clean_biobank(self.raw.biobank_samples)

    @cached_property
    def norms(self) -> DataFrame:
        return self.raw.severity_norms

    # Cohort and per-patient side tables ------------------------------------

    @cached_property
    def cohort(self) -> DataFrame:
        # One row per patient and read by nearly every later step: computed once and
        # checkpointed, so the later plans start from it instead of three exports.
        return stored(cohort.base_cohort(self.personal, self.diagnosis, self.genotypes))

    @cached_property
    def alleles(self) -> list[int]:
        return genetics.allele_list(self.cohort)

    @cached_property
    def milestones_wide(self) -> DataFrame:
        # Aggregated over all visits first; the feature join keeps cohort patients only.
        return disability.milestone_dates(self.visits)

    @cached_property
    def relapses(self) -> DataFrame:
        return events.relapse_rate(self.cohort, self.episodes)

    @cached_property
    def exposure(self) -> DataFrame:
        return events.treatment_exposure(self.courses)

    @cached_property
    def first_high(self) -> DataFrame:
        return events.first_high_efficacy_start(self.cohort, self.courses)

    @cached_property
    def iedss(self) -> DataFrame:
        return disability.irreversible_edss(self.cohort, self.visits)

    @cached_property
    def latest(self) -> DataFrame:
        return disability.latest_irreversible_edss(self.cohort, self.iedss, sorting_tasks(self.visits))

    @cached_property
    def severity(self) -> DataFrame:
        return disability.with_severity(self.latest, self.norms)

    def _features(self, side: Callable[[DataFrame], DataFrame]) -> DataFrame:
        tables = (self.milestones_wide, self.relapses, self.exposure, self.first_high, self.severity)
        return features.patient_features(self.cohort, *map(side, tables), self.alleles)

    @cached_property
    def features(self) -> DataFrame:
        """The feature table for jobs that read a few of its columns; what they don't read is not computed."""
        return self._features(lambda table: table)

    @cached_property
    def whole_features(self) -> DataFrame:
        """The feature table for jobs that need all of it.

        All side tables are keyed by patient, so Spark would aggregate, sort and
        join them in the same tasks, whose memory adds up. They are stored one by
        one first.
        """
        return self._features(stored)

    @cached_property
    def dosage(self) -> DataFrame:
        return genetics.allele_dosage(self.cohort, self.alleles)

    @cached_property
    def scan(self):
        """Association scan over the (stored) feature table."""
        from cohortscan.stats.scan import Scan

        return Scan(stored(self.whole_features), self.alleles)

    @cached_property
    def survival_scan(self):
        """Scan of the survival outcomes alone: stores their dates, so no other feature is computed."""
        from cohortscan.stats.scan import SURVIVAL_COLUMNS, Scan

        return Scan(stored(self.features.select(*SURVIVAL_COLUMNS)), self.alleles)
