"""Robustness checks: sensitivity to alpha, duplicates and outliers, multiple testing correction and power analysis."""

import math
from collections.abc import Sequence
from dataclasses import replace
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from variantry.functions.distributions import student_quantile
from variantry.operators import decisions
from variantry.operators.statistics.diagnostics import with_outlier_flags
from variantry.operators.statistics.inference import N_PAIRS, Inference
from variantry.operators.statistics.samples import NET_REVENUE, Samples
from variantry.scaling.hot_keys import SkewAwareLookup, join_lookup
from variantry.scaling.ordered import (
    split_ordered_groups,
    union_parts,
    with_window_aggregates,
    min_aggregate,
    total,
)
from variantry.scaling.scratch import materialize
from variantry.settings import DEFAULT_SETTINGS, AnalysisSettings


def sweep_alpha_levels(
    samples: Samples,
    alpha_percents: Sequence[int] = (1, 5, 10),
    settings: AnalysisSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each experiment's recommendation at several significance levels.

    P-values do not depend on alpha, so the tests run only once, at the largest alpha.
    """
    inference = Inference(
        samples.histogram(),
        replace(settings, significance_level=max(alpha_percents) / 100),
    )
    alpha_percent = F.explode(F.lit(list(alpha_percents)).cast("array<bigint>"))
    alpha_sql = "alpha_percent / 100"
    keys = [*samples.keys, "alpha_percent"]

    experiments = decisions.with_strongest_pair(inference, inference.all_pairs)
    evidence = decisions.with_evidence(
        experiments.withColumn("alpha_percent", alpha_percent),
        alpha_sql,
        settings.practical_effect,
    )
    pair_counts = (
        inference.all_pairs.withColumn("alpha_percent", alpha_percent)
        .groupBy(*keys)
        .agg(F.expr(f"count_if(test.p < {alpha_sql} / ({N_PAIRS})) AS n_pairs"))
    )
    return (
        decisions.with_recommendation(evidence)
        .join(pair_counts, keys, "left")
        .selectExpr(
            *keys,
            "significant",
            "IF(significant, nvl(n_pairs, 0), 0) AS n_significant_pairs",
            "recommendation",
        )
    )


def measure_duplicate_impact(
    observations: DataFrame, settings: AnalysisSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """For experiments with duplicates, return their count ``n_extra`` and the decision with and without them."""
    sample_exprs = ["experiment_id", "user_group", f"{NET_REVENUE} AS value"]
    row_counts = observations.groupBy(observations.drop("received_at").columns).agg(
        F.count("*").alias("n_copies")
    )
    deduplicated = materialize(
        row_counts.selectExpr(*sample_exprs, "n_copies"), "distinct"
    )
    duplicate_counts = (
        deduplicated.filter("n_copies > 1")
        .groupBy("experiment_id")
        .agg(F.sum(F.col("n_copies") - 1).alias("n_extra"))
    )
    return _with_both_decisions(
        duplicate_counts, observations.selectExpr(*sample_exprs), deduplicated, settings
    )


def measure_outlier_impact(
    samples: Samples, settings: AnalysisSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """For experiments with outliers, return their count ``n_outliers`` and the decision with and without them."""
    flagged = materialize(
        with_outlier_flags(samples).select(
            *samples.variant_keys, "value", "is_outlier"
        ),
        "flagged",
    )
    outlier_counts = (
        flagged.filter("is_outlier")
        .groupBy("experiment_id")
        .agg(F.count("*").alias("n_outliers"))
    )
    return _with_both_decisions(
        outlier_counts, flagged, flagged.filter("NOT is_outlier"), settings
    )


def _with_both_decisions(
    experiments: DataFrame,
    all_values: DataFrame,
    clean_values: DataFrame,
    settings: AnalysisSettings,
) -> DataFrame:
    """Add each experiment's recommendation and winner for the full and cleaned data, plus a ``changed`` flag.

    Both versions are tested in one run by adding ``is_clean`` to the experiment key.
    """
    affected = SkewAwareLookup(experiments, ["experiment_id"])
    columns = ["experiment_id", "user_group", "value"]
    combined = all_values.select(*columns, F.lit(False).alias("is_clean")).union(
        clean_values.select(*columns, F.lit(True))
    )
    samples = Samples(
        affected.join(combined, "semi"), "value", ["experiment_id", "is_clean"]
    )
    comparison = (
        decisions.decide(Inference(samples.histogram(), settings))
        .groupBy("experiment_id")
        .agg(
            F.min_by("recommendation", "is_clean").alias("recommendation"),
            F.min_by("winning_variant", "is_clean").alias("winning_variant"),
            F.max_by("recommendation", "is_clean").alias("clean_recommendation"),
            F.max_by("winning_variant", "is_clean").alias("clean_winner"),
        )
    )
    changed_sql = "recommendation != clean_recommendation OR winning_variant != clean_winner AS changed"
    return affected.table.join(comparison, "experiment_id").selectExpr("*", changed_sql)


def adjust_for_false_discoveries(tests: DataFrame, fdr: float = 0.05) -> DataFrame:
    """Return the rows with a non-null ``p_value``, adding the Benjamini-Hochberg ``q_value`` within each ``family``.

    Only distinct p-values are scanned, in descending order. Very large families are processed in slices.
    """
    valid_tests = tests.filter("p_value IS NOT NULL")
    p_value_counts = valid_tests.groupBy("family", "p_value").agg(
        F.count("*").alias("n_tests")
    )
    keys, order_by = ["family"], ["falling_p"]

    def with_q_bounds(part: DataFrame) -> DataFrame:
        with_counts = with_window_aggregates(
            part,
            keys,
            order_by,
            before={"n_above": total("n_tests")},
            overall={"m": total("n_tests")},
        )
        ranked = with_counts.selectExpr(
            "*", "m - n_above AS p_rank", "m * p_value / (m - n_above) AS bound"
        )
        return with_window_aggregates(
            ranked, keys, order_by, before={"bound_above": min_aggregate("bound")}
        )

    bounds = union_parts(
        map(
            with_q_bounds,
            split_ordered_groups(
                p_value_counts.withColumn("falling_p", -F.col("p_value")),
                keys,
                order_by,
            ),
        )
    )
    # Clamp to p, since floating-point rounding can leave m * p / m just below it.
    q_value = F.greatest(F.least("bound", "bound_above"), "p_value").alias("q_value")
    q_values = bounds.select("family", "p_value", "p_rank", q_value)
    return join_lookup(valid_tests, q_values, ["family", "p_value"]).withColumn(
        "is_discovery", F.col("q_value") < fdr
    )


def estimate_required_sample_sizes(
    results: DataFrame,
    power: float = 0.8,
    settings: AnalysisSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """For each 'collect_more_data' decision, estimate the rows per variant needed to detect its effect with ``power``.

    The normal approximation gives a lower bound. Student's t quantiles add about z^2 / 4 rows, so only a few
    candidate sizes are evaluated.
    """
    upper_prob = 1 - settings.significance_level / 2
    z_alpha = NormalDist().inv_cdf(upper_prob)
    z_power = NormalDist().inv_cdf(power)
    lower_bound = (
        f"greatest(2, floor({2 * (z_alpha + z_power) ** 2!r}D / pow(effect_d, 2)))"
    )
    candidates = results.filter("recommendation = 'collect_more_data'").selectExpr(
        "experiment_id",
        "effect_d",
        "least(a.n_values, b.n_values) AS n_now",
        f"explode(sequence({lower_bound}, {lower_bound} + {math.ceil(z_alpha**2 + z_power**2) + 2})) AS n",
    )
    quantile_sum = student_quantile(upper_prob, "2 * n - 2") + student_quantile(
        power, "2 * n - 2"
    )
    sufficient_sizes = candidates.filter(
        F.col("n") >= 2 * quantile_sum**2 / F.col("effect_d") ** 2
    )
    required_sizes = sufficient_sizes.groupBy("experiment_id", "effect_d", "n_now").agg(
        F.min("n").alias("n_required")
    )
    return required_sizes.selectExpr("*", "greatest(n_required - n_now, 0) AS n_more")
