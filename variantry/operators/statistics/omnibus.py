"""Omnibus tests for any difference among an experiment's variants.

Each test has two stages: aggregates over the experiment's variants, and a transform that converts them
to a struct with the ``statistic`` and unrounded ``p``. This lets several tests share one ``groupBy``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from variantry.functions.distributions import chi_square_survival, f_survival
from variantry.operators.statistics.ranks import rank_aggregates, with_mid_ranks
from variantry.operators.statistics.samples import Samples, compute_moments
from variantry.scaling.ordered import union_parts


def anova(samples: Samples) -> DataFrame:
    """Run a one-way ANOVA for each experiment with two or more variants."""
    variants = with_grand_mean(compute_moments(samples), samples.keys)
    return with_anova(
        aggregate_by_experiment(variants, samples.keys, *anova_aggregates())
    )


def kruskal_wallis(samples: Samples) -> DataFrame:
    """Run the Kruskal-Wallis test for each experiment with two or more variants."""
    ranked = (
        with_mid_ranks(part, samples.keys).groupBy(*samples.variant_keys)
        for part in samples.parts
    )
    variants = union_parts(
        part.agg(F.sum("n_rows").alias("n_values"), *rank_aggregates())
        for part in ranked
    )
    return with_kruskal_wallis(
        aggregate_by_experiment(variants, samples.keys, *kruskal_wallis_aggregates())
    )


def aggregate_by_experiment(
    variants: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute ``n_variants``, ``n_values`` and ``aggregates`` for each experiment with two or more variants."""
    count_aggregates = [
        F.count("*").alias("n_variants"),
        F.sum("n_values").alias("n_values"),
    ]
    return (
        variants.groupBy(*keys)
        .agg(*count_aggregates, *aggregates)
        .filter("n_variants >= 2")
    )


def with_grand_mean(variants: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the experiment-level ``grand_mean`` required by :func:`anova_aggregates`."""
    experiment_window = f"OVER (PARTITION BY {', '.join(keys)})"
    return variants.selectExpr(
        "*",
        f"sum(value_sum) {experiment_window} / sum(n_values) {experiment_window} AS grand_mean",
    )


def anova_aggregates() -> list[Column]:
    """Return aggregates for the between-variant and within-variant sums of squares."""
    return [
        F.expr("sum(n_values * pow(value_mean - grand_mean, 2)) AS squares_between"),
        F.expr("sum((n_values - 1) * value_variance) AS squares_within"),
    ]


def with_anova(experiments: DataFrame) -> DataFrame:
    """Add ``anova``: the one-way F test with its degrees of freedom. Null if all samples are constant."""
    stats = experiments.selectExpr(
        "*",
        "n_variants - 1 AS df_between",
        "n_values - n_variants AS df_within",
        "try_divide(squares_between * (n_values - n_variants), squares_within * (n_variants - 1)) AS f",
    )
    p_value = f_survival("f", "df_between", "df_within")
    test_struct = F.struct(
        F.col("f").alias("statistic"), p_value.alias("p"), "df_between", "df_within"
    )
    return stats.select(*experiments.columns, test_struct.alias("anova"))


def kruskal_wallis_aggregates() -> list[Column]:
    """Return aggregates for the between-variant and total sums of squared centred ranks."""
    return [
        F.expr("sum(rank_excess * rank_excess / n_values) AS rank_spread_between"),
        F.sum("rank_spread").alias("rank_spread"),
    ]


def with_kruskal_wallis(experiments: DataFrame) -> DataFrame:
    """Add ``kruskal_wallis``: the tie-corrected H test with its ``df``. Null if all values are equal."""
    stats = experiments.selectExpr(
        "*",
        "n_variants - 1 AS df",
        "try_divide((n_values - 1) * rank_spread_between, rank_spread) AS h",
    )
    test_struct = F.struct(
        F.col("h").alias("statistic"), chi_square_survival("h", "df").alias("p"), "df"
    )
    return stats.select(*experiments.columns, test_struct.alias("kruskal_wallis"))
