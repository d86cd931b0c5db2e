"""Experiment recommendations, robustness checks and partner-level aggregates."""

from pyspark.sql import DataFrame, SparkSession

from variantry.operators import decisions, partners, robustness
from variantry.operators.statistics.inference import Inference
from variantry.queries.common import (
    observations,
    load_revenue_histogram,
    load_revenue_samples,
)
from variantry.queries.comparisons import headline_tests
from variantry.scaling.scratch import materialize


def decide_experiments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derive each experiment's recommendation from significance and effect size, with winner, confidence and risks.

    Returns one row per experiment with two or more variants, using the decision table in
    :mod:`variantry.operators.decisions`. A difference is ``practical`` if Cohen's d is at least 0.2. With two
    variants, the p-value and d come from the two-sample test; with more, they come from :func:`winner_evidence`.
    """
    recommendations = decisions.decide(
        Inference(load_revenue_histogram(spark, tables_dir))
    )
    return recommendations.select("experiment_id", *decisions.DECISION_COLUMNS)


def winner_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the winner's most significant pairwise comparison in each experiment with three or more variants.

    ``rival`` is the other variant in that pair, reported with the pair's p-value and absolute Cohen's d. Pairwise
    tests run only for significant experiments; the others have no rival, a p-value of 1 and a d of 0.
    """
    return decisions.decide(
        Inference(load_revenue_histogram(spark, tables_dir).having("n_variants > 2"))
    ).select(
        "experiment_id",
        "winning_variant",
        "rival",
        "p_value",
        "effect_d",
        "magnitude",
        "practical",
    )


def required_sample_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the per-variant sample size required for 80% power in experiments that need more data.

    Assumes that the observed effect is the true effect. ``n_now`` is the size of the smaller sample, and
    ``n_more`` is the number of additional rows it needs to reach ``n_required``.
    """
    two_variant_inference = Inference(
        load_revenue_histogram(spark, tables_dir).having("n_variants = 2")
    )
    recommendations = decisions.decide_two_variant_experiments(two_variant_inference)
    return robustness.estimate_required_sample_sizes(
        materialize(recommendations, "decisions")
    )


def significance_level_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate each recommendation at significance levels of 1%, 5% and 10%.

    Returns three rows per experiment with a decision. The level applies to the headline and pairwise tests, but
    not to the normality test.
    """
    return robustness.sweep_alpha_levels(load_revenue_samples(spark, tables_dir))


def duplicate_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check whether duplicate rows, which only raise a warning, change an experiment's recommendation or winner.

    Returns one row per experiment that has a decision and contains duplicates, ignoring ``received_at``. The
    ``clean_`` columns come from rerunning the full analysis on deduplicated rows.
    """
    return robustness.measure_duplicate_impact(observations(spark, tables_dir))


def false_discovery_control(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute Benjamini-Hochberg q-values across all experiments to control the false discovery rate at 5%.

    Without correction, about 5% of experiments with no true effect still test as significant. Returns one row
    per experiment with a p-value. ``is_discovery`` is true if ``q_value`` is below 0.05.
    """
    p_values = headline_tests(spark, tables_dir).selectExpr(
        "experiment_id", "p_value", "'all experiments' AS family"
    )
    return robustness.adjust_for_false_discoveries(
        materialize(p_values, "p-values")
    ).drop("family")


def partner_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate experiment outcomes, net revenue and the lead of winners recommended for rollout by partner.

    Each experiment is assigned to its most frequent partner; those with no partner are grouped under null.
    ``scaled_lead`` sums the net revenue lead over the runner-up for winners recommended for rollout.
    """
    return partners.build_scorecard(observations(spark, tables_dir))


def pooled_partner_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the effect of higher cashback on net revenue per partner using a random-effects model.

    Returns one row per partner with at least two two-variant experiments. ``pooled_d`` is Cohen's d for the
    higher-cashback variant versus the lower, so it is negative when more cashback reduces net revenue. ``tau2``
    is the between-experiment variance of the true effect.
    """
    return partners.pool_offer_effects(observations(spark, tables_dir))


CASHBACK_RESPONSE_SQL = """
    WITH points AS (
        SELECT partner, experiment_id, cashback / total_sales * 100 AS x, ln(buyers) AS y FROM variant_days
        WHERE partner IS NOT NULL AND cashback IS NOT NULL AND buyers > 0 AND total_sales > 0),
    centred AS (
        SELECT partner, experiment_id, x - avg(x) OVER own AS dx, y - avg(y) OVER own AS dy
        FROM points WINDOW own AS (PARTITION BY partner, experiment_id))
    SELECT partner, count(*) AS n_rows, count(DISTINCT experiment_id) AS n_experiments,
           CASE WHEN sum(dx * dx) >= 1e-6 THEN sum(dx * dy) / sum(dx * dx) END AS slope,
           CASE WHEN slope <= 10 THEN exp(slope) - 1 END AS buyers_lift
    FROM centred GROUP BY 1"""


def learn_cashback_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each partner's buyer lift per percentage point of cashback from within-experiment variation.

    ``slope`` is the regression slope of log buyers on cashback as a percentage of sales, and ``buyers_lift``
    expresses it as a growth rate. Both are null if the cashback rate never varies within an experiment.
    """
    return partners.fit_cashback_response(observations(spark, tables_dir))
