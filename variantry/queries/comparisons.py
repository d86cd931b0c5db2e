"""Hypothesis tests and estimates that compare the variants of each experiment."""

from pyspark.sql import DataFrame, SparkSession

from variantry.operators.metrics import VARIANT_KEY
from variantry.operators.statistics import (
    bootstrap,
    inference,
    omnibus,
    posterior,
    ranks,
    two_sample,
)
from variantry.operators.statistics.samples import (
    NET_REVENUE,
    Samples,
    compute_moments,
    build_variant_pairs,
)
from variantry.queries.common import (
    SAMPLES_SQL,
    observations,
    load_revenue_histogram,
    load_revenue_samples,
)
from variantry.scaling.scratch import materialize
from variantry.settings import DEFAULT_SETTINGS

_PAIR_KEY = ("experiment_id", "group_a", "group_b")
_SIGNIFICANCE_LEVEL = DEFAULT_SETTINGS.significance_level


def normality_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the Shapiro-Wilk test on each variant's full net revenue sample.

    Returns one row per variant; ``is_normal`` is true if p > 0.05. Samples that are constant or have fewer than
    eight values get a ``note`` instead and are treated as non-normal. ``large_sample`` flags samples with more
    than 5,000 values, where the p-value is less reliable.
    """
    variants = inference.summarize_variants(load_revenue_samples(spark, tables_dir))
    return variants.select(*VARIANT_KEY, "n_values", "normality.*")


def choose_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Select the test method for each experiment based on the number of variants and their normality.

    Returns one row per experiment. If ``all_normal``, the method is 'welch' for two variants and 'anova' for more;
    otherwise it is the corresponding rank test, 'mann_whitney' or 'kruskal_wallis'. A single variant gets 'none'.
    """
    samples = load_revenue_samples(spark, tables_dir)
    return inference.select_test_methods(
        inference.summarize_variants(samples), samples.keys
    )


def welch_t_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run Welch's t-test on mean net revenue for every pair of variants.

    The test allows for unequal variances and is run here regardless of normality. It is undefined if either
    sample has a single value or both are constant.
    """
    statistic, p_value, significant = two_sample.verdict("welch", _SIGNIFICANCE_LEVEL)
    test_results = two_sample.with_welch(
        _pairs(load_revenue_samples(spark, tables_dir))
    )
    return test_results.select(*_PAIR_KEY, statistic, "welch.df", p_value, significant)


def mann_whitney_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the Mann-Whitney U test for every pair of variants, with exact p-values for small samples without ties.

    ``statistic`` counts how often a ``group_a`` value exceeds a ``group_b`` value, with ties counting as 0.5.
    ``is_exact`` is true if either sample has at most eight values and there are no ties; otherwise the p-value
    uses the normal approximation with tie and continuity corrections.
    """
    samples = load_revenue_samples(spark, tables_dir)
    pairs = materialize(_pairs(samples), "pairs")
    ranked_pairs = pairs.join(
        ranks.pair_ranks(samples.parts, pairs, samples.keys), list(_PAIR_KEY)
    )
    statistic, p_value, significant = two_sample.verdict(
        "mann_whitney", _SIGNIFICANCE_LEVEL
    )
    test_results = two_sample.with_mann_whitney(ranked_pairs)
    return test_results.select(
        *_PAIR_KEY, statistic, "mann_whitney.is_exact", p_value, significant
    )


def anova_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run a one-way ANOVA on mean net revenue across each experiment's variants.

    Returns one row per experiment with two or more variants, regardless of normality. The F statistic is
    undefined if every sample is constant.
    """
    test_results = omnibus.anova(load_revenue_samples(spark, tables_dir))
    return test_results.select(
        "experiment_id",
        "anova.df_between",
        "anova.df_within",
        *two_sample.verdict("anova", _SIGNIFICANCE_LEVEL),
    )


def kruskal_wallis_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the Kruskal-Wallis rank test on net revenue across each experiment's variants.

    Returns one row per experiment with two or more variants. The H statistic is corrected for ties and is
    undefined if all values are equal.
    """
    return omnibus.kruskal_wallis(load_revenue_samples(spark, tables_dir)).select(
        "experiment_id",
        "n_values",
        "kruskal_wallis.df",
        *two_sample.verdict("kruskal_wallis", _SIGNIFICANCE_LEVEL),
    )


def mean_difference_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for the difference in mean net revenue of every pair of variants.

    ``std_error`` allows for unequal variances, and the t quantile has n_a + n_b - 2 degrees of freedom.
    The difference and bounds are in reais, rounded to the cent.
    """
    pairs = two_sample.with_confidence_interval(
        _pairs(load_revenue_samples(spark, tables_dir)),
        DEFAULT_SETTINGS.confidence_level,
    )
    return pairs.select(
        *_PAIR_KEY, "mean_difference", "std_error", "ci_lower", "ci_upper"
    )


EFFECT_SIZES_SQL = f"""
    WITH {SAMPLES_SQL},
    pairs AS (
        SELECT experiment_id, a.user_group AS group_a, b.user_group AS group_b, a.n AS n_a, b.n AS n_b,
               sqrt(((a.n - 1) * a.variance + (b.n - 1) * b.variance) / (a.n + b.n - 2)) AS s,
               IF(s = 0, 0, (a.mean - b.mean) / s) AS d
        FROM variants a JOIN variants b USING (experiment_id) WHERE a.user_group < b.user_group)
    SELECT * EXCLUDE (s, d), printf('%.4f', d)::DOUBLE AS effect_d,
           CASE WHEN abs(d) >= 0.8 THEN 'large' WHEN abs(d) >= 0.5 THEN 'medium' WHEN abs(d) >= 0.2 THEN 'small'
                ELSE 'negligible' END AS magnitude
    FROM pairs"""


def effect_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the effect size (Cohen's d) for every pair of variants.

    Cohen's d is the mean difference divided by the pooled standard deviation. ``magnitude`` is based on its
    absolute value: 'small' from 0.2, 'medium' from 0.5, 'large' from 0.8, and otherwise 'negligible'.
    """
    pairs = two_sample.with_effect_size(_pairs(load_revenue_samples(spark, tables_dir)))
    return pairs.selectExpr(
        *_PAIR_KEY, "a.n_values AS n_a", "b.n_values AS n_b", "effect_d", "magnitude"
    )


def headline_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run each experiment's primary test for a significant difference between its variants.

    Returns one row per experiment with two or more variants, using the method selected by :func:`choose_tests`.
    An undefined test is reported as not significant.
    """
    return _run_primary_tests(load_revenue_samples(spark, tables_dir)).drop(
        "top_variant"
    )


def two_variant_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the primary test result, confidence interval and effect size for each two-variant experiment.

    The interval and effect size are based on means, even when the test is rank-based.
    """
    two_variant_histogram = load_revenue_histogram(spark, tables_dir).having(
        "n_variants = 2"
    )
    return (
        inference.Inference(two_variant_histogram).headline_tests().drop("n_variants")
    )


def bonferroni_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run Bonferroni-corrected post hoc tests for significant experiments with three or more variants.

    Returns one row per pair, using Welch's test if all of the experiment's variants are normal and Mann-Whitney
    otherwise. ``p_value`` is unadjusted and is compared with ``adjusted_alpha``, the significance level divided
    by the number of pairs.
    """
    return inference.Inference(
        load_revenue_histogram(spark, tables_dir)
    ).bonferroni_pairs()


def multi_metric_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run each experiment's primary test on buyers, sales, commission, cashback and net revenue.

    Returns one row per experiment and ``metric``. Normality, and therefore the test method, is determined
    separately for each metric. ``top_variant`` is the variant with the highest total for that metric.
    """
    wide_metrics = observations(spark, tables_dir).selectExpr(
        *VARIANT_KEY,
        "buyers",
        "total_sales",
        "commission",
        "cashback",
        f"{NET_REVENUE} AS net_revenue",
    )
    long_metrics = wide_metrics.unpivot(list(VARIANT_KEY), None, "metric", "value")
    return _run_primary_tests(
        Samples(long_metrics, "value", ["experiment_id", "metric"])
    )


def approx_rank_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the probability of superiority, to screen very large experiments without a hypothesis test.

    Returns one row per pair of variants. A ``superiority`` of 0.5 means neither variant tends to be higher, and 1
    means ``group_a`` is always higher. It is computed from value counts, so it is exact despite the function name.
    """
    return ranks.probability_of_superiority(load_revenue_histogram(spark, tables_dir))


def bootstrap_per_buyer_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute a 95% bootstrap interval for each variant's net revenue per buyer.

    Returns one row per variant with at least eight rows that have buyers. Whole rows are resampled to preserve
    the correlation between revenue and buyers. The bounds are deterministic for a given input.
    """
    intervals = bootstrap.per_buyer_intervals(load_revenue_samples(spark, tables_dir))
    return intervals.withColumnRenamed("per_buyer", "net_revenue_per_buyer")


def probability_best_variant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the posterior probability that each variant has the highest true mean net revenue in its experiment.

    Returns one row per variant, for experiments with at least two variants where every variant has a defined
    variance. The probabilities sum to 1 within each experiment.
    """
    samples = load_revenue_samples(spark, tables_dir)
    return posterior.probability_of_being_best(compute_moments(samples), samples.keys)


def _pairs(samples: Samples) -> DataFrame:
    return build_variant_pairs(compute_moments(samples), samples.keys)


def _run_primary_tests(samples: Samples) -> DataFrame:
    test_results = inference.run_overall_tests(
        inference.summarize_variants(samples), samples.keys
    )
    return test_results.select(
        *samples.keys,
        "n_variants",
        "test_method",
        *two_sample.verdict("test", _SIGNIFICANCE_LEVEL),
        test_results["winner.user_group"].alias("top_variant"),
    )
