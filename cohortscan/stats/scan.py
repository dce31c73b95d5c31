"""The association scan: every observed allele against every outcome.

``Scan`` builds the level histograms once from the feature table and hands
them to the test functions.  Alleles, encodings and outcomes are grouping
keys, so the number of Spark jobs does not depend on the number of alleles.
The histograms are checkpointed to the cluster's checkpoint folder because
many tests read them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortscan.stats import cox_checks, means, models, props, survival
from cohortscan.stats.cells import (
    A1,
    A2,
    CELL,
    COX_OUTCOMES,
    LREG_OUTCOMES,
    MEANS_OUTCOMES,
    PROPS_OUTCOMES,
    category_values,
    encoding_levels,
    family_of,
    level_histogram,
    numeric_values,
    restrict_to_scan,
    scan_encodings,
    survival_values,
    typed_patients,
)
from cohortscan.session import stored


#: Features that survival outcomes are read from.
SURVIVAL_COLUMNS = (A1, A2, "ms_onset", "last_clinical_follow_up", *COX_OUTCOMES)


class Scan:
    """Histograms and tests of one feature table."""

    def __init__(self, features: DataFrame, alleles: list[int], endpoints: Sequence[str] = COX_OUTCOMES):
        self.features = features
        self.alleles = alleles
        self.endpoints = endpoints

    @cached_property
    def typed(self) -> DataFrame:
        return typed_patients(self.features)

    @cached_property
    def levels(self) -> DataFrame:
        return stored(encoding_levels(self.typed, self.alleles))

    @cached_property
    def encodings(self) -> DataFrame:
        return scan_encodings(self.levels)

    def _hist(self, values: DataFrame, keys: list[str]) -> DataFrame:
        return stored(restrict_to_scan(level_histogram(values, keys, self.alleles), self.encodings))

    @cached_property
    def numeric(self) -> DataFrame:
        return self._hist(numeric_values(self.typed, MEANS_OUTCOMES + LREG_OUTCOMES), ["value"])

    @cached_property
    def categories(self) -> DataFrame:
        return self._hist(category_values(self.typed, PROPS_OUTCOMES), ["category"])

    @cached_property
    def durations(self) -> DataFrame:
        return self._hist(survival_values(self.typed, self.endpoints), ["duration_days", "event"])

    # Validity ----------------------------------------------------------------

    @cached_property
    def validity(self) -> DataFrame:
        """(cell, family, level, n, distinct_values, level_ok, cell_ok)."""
        outcomes = F.array(*[F.lit(o) for o in MEANS_OUTCOMES + PROPS_OUTCOMES + LREG_OUTCOMES + COX_OUTCOMES])
        cells = self.encodings.select("allele", "encoding", F.explode(outcomes).alias("outcome"))
        cell_levels = cells.join(self.levels.select("allele", "encoding", "level"), ["allele", "encoding"])
        key = [*CELL, "level"]
        stats = (
            self.numeric.groupBy(*key).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("distinct_values"))
            .unionByName(
                self.categories.groupBy(*key).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("distinct_values"))
            )
            .unionByName(
                self.durations.groupBy(*key).agg(
                    F.sum("n").alias("n"), F.countDistinct("duration_days").alias("distinct_values")
                )
            )
        )
        out = cell_levels.join(stats, key, "left").select(
            *CELL,
            family_of(F.col("outcome")).alias("family"),
            "level",
            F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
            F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
        )
        ok = (F.col("n") >= 3) & (F.col("distinct_values") >= 2)
        # A few rows per allele that six tests read.
        return stored(
            out.withColumn("level_ok", ok).withColumn("cell_ok", F.bool_and("level_ok").over(Window.partitionBy(*CELL)))
        )

    def _means_validity(self) -> DataFrame:
        return self.validity.filter(F.col("family") == "means")

    # Means family ------------------------------------------------------------

    @cached_property
    def means_hist(self) -> DataFrame:
        return self.numeric.filter(F.col("outcome").isin(list(MEANS_OUTCOMES)))

    @cached_property
    def means_moments(self) -> DataFrame:
        return means.level_moments(self.means_hist)

    @cached_property
    def ranks(self) -> tuple[DataFrame, DataFrame]:
        return means.pooled_ranks(numeric_values(self.typed, MEANS_OUTCOMES))

    @cached_property
    def rank_sums(self) -> DataFrame:
        return means.level_rank_sums(self.means_hist, self.ranks[0])

    def _valid_levels(self) -> DataFrame:
        return self._means_validity().filter(F.col("level_ok")).select(*CELL, "level")

    def shapiro_wilk(self) -> DataFrame:
        return means.shapiro_wilk(self.means_hist, self.means_moments, self._valid_levels())

    def qq_points(self) -> DataFrame:
        return means.qq_points(self.means_hist, self._valid_levels())

    def welch_t_test(self) -> DataFrame:
        return means.welch_t_test(self.means_moments, means.valid_cells(self._means_validity(), levels=2))

    def rank_sum_test(self) -> DataFrame:
        return means.rank_sum_test(self.rank_sums, self.ranks[1], means.valid_cells(self._means_validity(), levels=2))

    def one_way_anova(self) -> DataFrame:
        return means.one_way_anova(self.means_moments, means.valid_cells(self._means_validity(), min_levels=3))

    def kruskal_wallis(self) -> DataFrame:
        return means.kruskal_wallis(
            self.rank_sums, self.ranks[1], means.valid_cells(self._means_validity(), min_levels=3)
        )

    # Proportions family ----------------------------------------------------------

    @cached_property
    def contingency(self) -> DataFrame:
        return props.contingency_counts(self.categories)

    def chi_square_test(self) -> DataFrame:
        return props.chi_square_test(self.contingency)

    def fisher_exact_test(self) -> DataFrame:
        return props.fisher_exact_test(self.contingency)

    def fisher_exact_monte_carlo(self) -> DataFrame:
        return props.fisher_exact_monte_carlo(self.contingency)

    # Regression family -----------------------------------------------------------

    @cached_property
    def linear_hist(self) -> DataFrame:
        return self.numeric.filter(F.col("outcome").isin([o for o in LREG_OUTCOMES if not o.startswith("arr_")]))

    def linear_model_scan(self) -> DataFrame:
        return models.linear_model_scan(means.level_moments(self.linear_hist))

    def linear_model_residuals(self) -> DataFrame:
        return models.linear_model_residuals(self.linear_hist, means.level_moments(self.linear_hist))

    def negative_binomial_scan(self) -> DataFrame:
        rates = self.numeric.filter(F.col("outcome").isin([o for o in LREG_OUTCOMES if o.startswith("arr_")]))
        return models.negative_binomial_scan(rates)

    # Survival family -------------------------------------------------------------

    @cached_property
    def risk(self) -> DataFrame:
        return survival.risk_table(self.durations)

    def kaplan_meier_curves(self) -> DataFrame:
        return survival.kaplan_meier_curves(self.risk)

    def log_rank_test(self) -> DataFrame:
        return survival.log_rank_test(self.risk)

    def survival_limits(self) -> DataFrame:
        return survival.curve_limits(self.kaplan_meier_curves())

    def cox_model_scan(self) -> DataFrame:
        return survival.cox_model_scan(self.risk)

    def cox_concordance(self) -> DataFrame:
        return cox_checks.cox_concordance(self.risk)

    def proportional_hazards_test(self) -> DataFrame:
        return cox_checks.proportional_hazards_test(self.risk)

    # Everything ---------------------------------------------------------------

    def association_scan(self) -> DataFrame:
        """All tests in one long table keyed by (cell, test, term, metric)."""
        parts = [
            _long(self.shapiro_wilk(), "shapiro_wilk", ["n", "w", "p"], term=F.concat(F.lit("level"), F.col("level").cast("string"))),
            _long(self.welch_t_test(), "welch_t_test", ["mean_0", "mean_1", "t", "df", "p", "ci_low", "ci_high"], method=F.lit("t")),
            _long(self.rank_sum_test(), "rank_sum_test", ["w", "p"], method=F.col("method")),
            _long(self.one_way_anova(), "one_way_anova",
                  ["ss_between", "ss_within", "df_between", "df_within", "residual_se", "f", "p"], method=F.lit("f")),
            _long(self.kruskal_wallis(), "kruskal_wallis", ["h", "df", "p"], method=F.lit("chi_square")),
            _long(self.chi_square_test(), "chi_square_test", ["x2", "df", "p"], method=F.lit("chi_square")),
            _long(self.fisher_exact_test(), "fisher_exact_test", ["p", "odds_ratio", "ci_low", "ci_high"],
                  method=F.col("method")),
            _long(self.linear_model_scan(), "linear_model_scan", ["estimate", "se", "t", "p", "r2", "adj_r2", "f", "f_p",
                                                              "residual_se", "df_residual"],
                  term=F.col("term"), method=F.lit("t")),
            _long(self.negative_binomial_scan(), "negative_binomial_scan",
                  ["estimate", "se", "z", "p", "theta", "theta_se", "null_deviance", "residual_deviance", "aic"],
                  term=F.col("term"), method=F.lit("wald"), status=F.col("status")),
            _long(self.cox_model_scan(), "cox_model_scan",
                  ["coefficient", "hazard_ratio", "se", "z", "p", "ci_low", "ci_high", "concordance", "lr", "wald",
                   "score"], term=F.col("term"), method=F.lit("wald"), status=F.col("status")),
            _long(self.log_rank_test(), "log_rank_test", ["chi2", "df", "p"], method=F.lit("chi_square")),
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def adjusted_p_values(scan: DataFrame) -> DataFrame:
    """Holm and Benjamini-Hochberg adjustment of a scan's p-values, for each test on its own.

    ``scan`` is the long result table. Normality tests and intercepts are no
    hypotheses about an allele and are left out. A test has a few rows per
    allele and outcome, however many patients there are, so its p-values are
    ranked in one window.
    """
    p = F.col("value")
    wanted = (F.col("metric") == "p") & p.isNotNull() & ~F.isnan(p) & (F.col("status") == "ok")
    rows = scan.filter(wanted & (F.col("test") != "shapiro_wilk") & (F.col("term") != "(Intercept)"))
    by_test = Window.partitionBy("test")
    ranked = rows.select(
        "allele", "encoding", "outcome", "term", "test", p.alias("p"),
        F.count(F.lit(1)).over(by_test).alias("tests"),
        F.row_number().over(by_test.orderBy("value")).alias("rank"),
    )
    below = by_test.orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    above = by_test.orderBy(F.desc("rank")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    holm = F.max((F.col("tests") - F.col("rank") + 1) * F.col("p")).over(below)
    bh = F.min(F.col("tests") / F.col("rank") * F.col("p")).over(above)
    return ranked.withColumns({"p_holm": F.least(F.lit(1.0), holm), "p_bh": F.least(F.lit(1.0), bh)}).drop("rank")


def _long(
    df: DataFrame,
    test: str,
    metrics: list[str],
    *,
    term: F.Column | None = None,
    method: F.Column | None = None,
    status: F.Column | None = None,
) -> DataFrame:
    """Melt a test's result columns into (metric, value) rows."""
    entries = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    return df.select(
        "allele",
        "encoding",
        "outcome",
        family_of(F.col("outcome")).alias("family"),
        F.lit(test).alias("test"),
        (term if term is not None else F.lit("")).alias("term"),
        F.inline(entries),
        (method if method is not None else F.lit(None).cast("string")).alias("method"),
        (status if status is not None else F.lit("ok")).alias("status"),
    )


def carrier_survival(scan: Scan, allele: int, endpoint: str, encoding: str = "has_allele") -> DataFrame:
    """Kaplan-Meier curves of one allele, encoding and endpoint.

    Only the histogram of this allele and endpoint is built.
    """
    risk = Scan(scan.features, [allele], (endpoint,)).risk.filter(F.col("encoding") == encoding)
    return survival.kaplan_meier_curves(risk).select("level", "time", "at_risk", "events", "censored", "survival")
