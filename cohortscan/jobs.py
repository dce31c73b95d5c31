"""Job entry points: each takes a SparkSession and the folder of raw exports.

Every function returns the job's result as a DataFrame (lazy unless the job
writes), so callers decide whether to collect, show or write it.  The folder
holds one Parquet table per export, named as in ``cohortscan.sources.tables``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscan.operators.relational import lookup_first
from cohortscan.plans import cleaning, cohort, disability, events, features, genetics, norms, quality
from cohortscan.sources import raw_files, writers
from cohortscan.sources.tables import REGISTRY_EXPORTS, read_files
from cohortscan.stats import survival
from cohortscan.stats.scan import adjusted_p_values, carrier_survival
from cohortscan.streaming import features as streaming_features
from cohortscan.streaming import typing
from cohortscan.study import Study

# Typed exports ---------------------------------------------------------------


def clean_personal(spark: SparkSession, folder: str) -> DataFrame:
    """Typed patient export, one row per patient, published as the table ``personal``."""
    return writers.published(Study(spark, folder).personal, "personal")


def clean_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    """Typed diagnosis export with the detailed disease course."""
    return Study(spark, folder).diagnosis


def clean_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Typed clinical visits."""
    return Study(spark, folder).visits


def clean_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Typed relapse episodes."""
    return Study(spark, folder).episodes


def clean_drug_courses(spark: SparkSession, folder: str) -> DataFrame:
    """Typed drug courses with their length in days."""
    return Study(spark, folder).courses


def clean_genotypes(spark: SparkSession, folder: str) -> DataFrame:
    """Typed genotype workbook."""
    return Study(spark, folder).genotypes


def clean_biobank(spark: SparkSession, folder: str) -> DataFrame:
    """Typed biobank crosswalk."""
    return Study(spark, folder).biobank


def normalize_header_names(spark: SparkSession, folder: str) -> DataFrame:
    """Raw header to normalised column name for every export."""
    return cleaning.normalize_header_names(spark, folder)


def date_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw date value of the registry exports with its parse status."""
    study = Study(spark, folder)
    parts = [cleaning.date_values(t, study.raw.raw(t)) for t in REGISTRY_EXPORTS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def date_parse_audit(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Counts of missing, parsed and rejected date text per export column.

    The rejected values are quarantined with their export line as a
    published table at ``quarantine`` (by default under the session's output
    folder), so they can be corrected at the source.
    """
    values = date_values(spark, folder)
    target = quarantine or writers.output_root(spark, "date_quarantine")
    writers.publish(cleaning.rejected_dates(values), target)
    return cleaning.date_parse_audit(values)


def date_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every registry date that contradicts its patient's birth, onset, last follow-up or death."""
    study = Study(spark, folder)
    return quality.date_conflicts(study.personal, study.diagnosis, study.visits, study.episodes, study.courses)


def typing_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Patients whose DRB1 typing is absent, incomplete or contradictory, with their stored DNA samples."""
    study = Study(spark, folder)
    return quality.typing_worklist(study.personal, study.genotypes, study.biobank)


def import_visit_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Typed visits of the centres' raw export files; files that lack a column are listed beside them."""
    return raw_files.import_visits(read_files(spark, folder, "visit_export_files"))


def import_typing_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Typed genotypes of the laboratories' workbooks; workbooks that lack a column are listed beside them."""
    return raw_files.import_typings(read_files(spark, folder, "typing_workbooks"))


def incremental_registry_typing(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Type the files of every registry export that were not typed before, and return all typed rows.

    ``target`` holds the typed tables and the list of files done; a later run
    with the same ``target`` goes on from there. By default a run starts anew.
    """
    home = target or f"{writers.output_root(spark, 'typed_exports')}/{uuid.uuid4().hex}"
    return typing.type_exports(spark, folder, home)


def incremental_disability_features(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Disability milestones and irreversible EDSS of the cohort, updated by the visit files not taken in before.

    ``target`` holds what earlier runs took in; by default a run starts anew.
    """
    home = target or f"{writers.output_root(spark, 'disability_features')}/{uuid.uuid4().hex}"
    return streaming_features.follow_visits(Study(spark, folder).cohort, folder, home)


def lookup_sap_by_nhc(spark: SparkSession, folder: str) -> DataFrame:
    """Biobank sample id of each patient's hospital record number, first match wins."""
    study = Study(spark, folder)
    people = study.personal.select("patient_id", F.col("other_identifier").alias("nhc"))
    return lookup_first(people, "nhc", study.biobank, "nhc", "sheet_row", "sap", "sap").select(
        "patient_id", "nhc", "sap"
    )


def lookup_sap_by_local_id(spark: SparkSession, folder: str) -> DataFrame:
    """Biobank sample id of each patient's local identifier, first match wins."""
    study = Study(spark, folder)
    people = study.personal.select("patient_id", "local_identifier")
    return lookup_first(people, "local_identifier", study.biobank, "n_edmus", "sheet_row", "sap", "sap").select(
        "patient_id", "local_identifier", "sap"
    )


# Cohort ------------------------------------------------------------------------


def base_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Genotyped, non-wait-and-see patients with diagnosis and DRB1 alleles."""
    return Study(spark, folder).cohort


def cohort_attrition(spark: SparkSession, folder: str) -> DataFrame:
    """Registry patients by the reason that keeps them out of the cohort or the allele analysis."""
    study = Study(spark, folder)
    return cohort.cohort_attrition(study.personal, study.genotypes)


def observed_alleles(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct DRB1 allele groups of the cohort with their labels."""
    return cohort.observed_alleles(Study(spark, folder).cohort)


def haplotype_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort patients per unordered DRB1 haplotype."""
    return cohort.haplotype_counts(Study(spark, folder).cohort)


def cohort_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort counts and means per disease course and gender."""
    study = Study(spark, folder)
    return cohort.cohort_profile(study.cohort, study.relapses)


# Per-patient features ------------------------------------------------------------


def dss_milestones(spark: SparkSession, folder: str) -> DataFrame:
    """First date the running maximum DSS equals each level, back-filled from higher levels."""
    study = Study(spark, folder)
    return disability.dss_milestones(study.cohort, study.visits, match="exact")


def dss_milestones_at_least(spark: SparkSession, folder: str) -> DataFrame:
    """First date the DSS is at or above each level."""
    study = Study(spark, folder)
    return disability.dss_milestones(study.cohort, study.visits, match="at_least")


def relapse_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Relapses before progression, relapsing-phase length and annualised rate."""
    return Study(spark, folder).relapses


def relapse_rate_matched_only(spark: SparkSession, folder: str) -> DataFrame:
    """As relapse_rate, counting only real episode rows."""
    study = Study(spark, folder)
    return events.relapse_rate(study.cohort, study.episodes, count_unmatched=False)


def irreversible_edss_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Per-visit irreversible EDSS after removing the last six months."""
    return Study(spark, folder).iedss


def irreversible_edss_confirmed(spark: SparkSession, folder: str) -> DataFrame:
    """Per-visit irreversible EDSS confirmed by all later visits, then trimmed."""
    study = Study(spark, folder)
    return disability.irreversible_edss(study.cohort, study.visits, trim_first=False)


def latest_irreversible_edss(spark: SparkSession, folder: str) -> DataFrame:
    """Last irreversible EDSS overall and in the relapsing phase."""
    return Study(spark, folder).latest


def severity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Age- and duration-related severity scores for both phases."""
    study = Study(spark, folder)
    return disability.severity_scores(study.latest, study.norms)


def cohort_severity_norms(spark: SparkSession, folder: str) -> DataFrame:
    """Severity norms that rank each EDSS among the cohort's patients of similar disease duration or age."""
    return norms.cohort_severity_norms(Study(spark, folder).latest)


def treatment_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Time on high, moderate and other disease-modifying drugs per treated patient."""
    return Study(spark, folder).exposure


def first_high_efficacy_start(spark: SparkSession, folder: str) -> DataFrame:
    """First start of a high-efficacy drug per cohort patient."""
    return Study(spark, folder).first_high


def allele_dosage(spark: SparkSession, folder: str) -> DataFrame:
    """Copies of each observed allele per fully typed cohort patient (long)."""
    return Study(spark, folder).dosage


def allele_dosage_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Copies of each observed allele per fully typed cohort patient (wide)."""
    study = Study(spark, folder)
    return genetics.allele_dosage_wide(study.cohort, study.alleles)


def genetic_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Carrier, homozygote and copy-count groupings per patient and allele."""
    return genetics.genetic_encodings(Study(spark, folder).dosage)


def allele_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Carrier, homozygote and allele frequencies per observed allele."""
    return genetics.allele_frequencies(Study(spark, folder).cohort)


def patient_features(spark: SparkSession, folder: str) -> DataFrame:
    """The one-row-per-patient feature table, published as ``features``."""
    return writers.published(Study(spark, folder).whole_features, "features")


def time_to_event(spark: SparkSession, folder: str) -> DataFrame:
    """Event flag and time from onset per patient and survival endpoint."""
    return features.time_to_event(Study(spark, folder).features)


def write_patient_features(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Publish the feature table (partitioned by disease course) and read it back."""
    study = Study(spark, folder)
    table = study.whole_features
    root = target or writers.output_root(spark, "patient_features")
    writers.publish(table, root, partition_by=["disease_course"])
    return writers.read_published(spark, root).select(*table.columns)


# Association scan --------------------------------------------------------------


def sample_validity(spark: SparkSession, folder: str) -> DataFrame:
    """Which comparison cells have enough data for each test family."""
    return Study(spark, folder).scan.validity


def shapiro_wilk(spark: SparkSession, folder: str) -> DataFrame:
    """Shapiro-Wilk normality test per valid level of each means-family cell."""
    return Study(spark, folder).scan.shapiro_wilk()


def qq_points(spark: SparkSession, folder: str) -> DataFrame:
    """Normal Q-Q plot data per valid level of each means-family cell."""
    return Study(spark, folder).scan.qq_points()


def welch_t_test(spark: SparkSession, folder: str) -> DataFrame:
    """Welch t test of each valid two-level means-family cell."""
    return Study(spark, folder).scan.welch_t_test()


def rank_sum_test(spark: SparkSession, folder: str) -> DataFrame:
    """Wilcoxon rank-sum test of each valid two-level means-family cell."""
    return Study(spark, folder).scan.rank_sum_test()


def one_way_anova(spark: SparkSession, folder: str) -> DataFrame:
    """One-way ANOVA of each valid means-family cell with three or more levels."""
    return Study(spark, folder).scan.one_way_anova()


def kruskal_wallis(spark: SparkSession, folder: str) -> DataFrame:
    """Kruskal-Wallis test of each valid means-family cell with three or more levels."""
    return Study(spark, folder).scan.kruskal_wallis()


def contingency_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Level-by-category counts of each proportions-family cell, zeros included."""
    return Study(spark, folder).scan.contingency


def chi_square_test(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson chi-square test of each proportions-family cell."""
    return Study(spark, folder).scan.chi_square_test()


def fisher_exact_test(spark: SparkSession, folder: str) -> DataFrame:
    """Fisher exact test of each proportions-family cell."""
    return Study(spark, folder).scan.fisher_exact_test().drop("method")


def fisher_exact_monte_carlo(spark: SparkSession, folder: str) -> DataFrame:
    """Simulated Fisher p-value of each proportions-family cell larger than 2x2."""
    return Study(spark, folder).scan.fisher_exact_monte_carlo()


def linear_model_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Least squares of each non-rate regression outcome on each encoding."""
    return Study(spark, folder).scan.linear_model_scan()


def linear_model_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Quantiles of the residuals of each linear model."""
    return Study(spark, folder).scan.linear_model_residuals()


def negative_binomial_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Negative binomial regression of the relapse rate on each encoding."""
    return Study(spark, folder).scan.negative_binomial_scan()


def cox_model_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Cox model of each survival endpoint on each encoding."""
    return Study(spark, folder).survival_scan.cox_model_scan()


def kaplan_meier_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Kaplan-Meier curves per level of each survival cell."""
    return Study(spark, folder).survival_scan.kaplan_meier_curves()


def log_rank_test(spark: SparkSession, folder: str) -> DataFrame:
    """Log-rank test of each survival cell."""
    return Study(spark, folder).survival_scan.log_rank_test()


def survival_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Median survival time of each curve with an interval.

    The 95% limits of every curve at each of its times are published as ``survival_limits``.
    """
    return survival.survival_medians(writers.published(Study(spark, folder).survival_scan.survival_limits(), "survival_limits"))


def cox_concordance(spark: SparkSession, folder: str) -> DataFrame:
    """How well each Cox model orders patients, with the standard error."""
    return Study(spark, folder).survival_scan.cox_concordance()


def proportional_hazards_test(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the hazard ratios of each Cox model stay constant over time."""
    return Study(spark, folder).survival_scan.proportional_hazards_test()


def carrier_dss6_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Time from onset to DSS 6 for carriers (level 1) and non-carriers of DRB1*15."""
    return carrier_survival(Study(spark, folder).survival_scan, 15, "date_of_first_dss_6")


def association_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every allele against every outcome: all tests in one long table."""
    return Study(spark, folder).scan.association_scan()


def adjusted_associations(spark: SparkSession, folder: str) -> DataFrame:
    """P-values of the scan, adjusted for the number of tests made."""
    return adjusted_p_values(Study(spark, folder).scan.association_scan())


def write_scan_results_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the Q-Q points and survival curves of each level together and read both back."""
    scan = Study(spark, folder).scan
    tables = {"qq_points": scan.qq_points(), "kaplan_meier_curves": scan.kaplan_meier_curves()}
    root = writers.output_root(spark, "scan_results_by_level")
    version = writers.publish_many({name: (table, []) for name, table in tables.items()}, root)
    points, curves = (
        spark.read.schema(table.schema).parquet(f"{version}/{name}").withColumn("source", F.lit(name)) for name, table in tables.items()
    )
    key = ["source", "allele", "encoding", "outcome", "level"]
    return points.unionByName(curves, allowMissingColumns=True).select(
        *key, "rank", "sample", "theoretical", "line_slope", "line_intercept", "time", "at_risk", "events", "censored", "survival"
    )


def write_scan_results(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Publish the scan results by allele and family, with Q-Q points and curves beside them.

    The three tables go into one new version folder that is marked published
    only after all of them are written, so readers never see a mix of runs.
    """
    scan = Study(spark, folder).scan
    root = target or writers.output_root(spark, "scan_results")
    version = writers.publish_many(
        {
            "results": (scan.association_scan(), ["allele", "family"]),
            "qq_points": (scan.qq_points(), ["allele"]),
            "survival_curves": (scan.kaplan_meier_curves(), ["allele"]),
        },
        root,
    )
    cols = ["allele", "encoding", "outcome", "family", "test", "term", "metric", "value", "method", "status"]
    return spark.read.parquet(f"{version}/results").select(*cols)
