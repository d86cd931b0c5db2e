"""Two-sample tests, confidence intervals and effect sizes.

Input rows hold the two variants' moments in the structs ``a`` and ``b``. Differences are a minus b.
Each test adds a struct, named after the test, with its ``statistic`` and unrounded ``p``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from variantry.functions.distributions import (
    normal_survival,
    student_quantile,
    student_two_sided_p_value,
)
from variantry.functions.exact_u import exact_u_cdf
from variantry.functions.numbers import round_half_even

MAX_EXACT_SAMPLE_SIZE = 8

# Cohen's effect size labels, mapped to their minimum absolute d.
MAGNITUDE_THRESHOLDS = {"large": 0.8, "medium": 0.5, "small": 0.2}


def verdict(test_col: str, alpha: Column | float) -> list[Column]:
    """Return the rounded statistic and p-value of ``test_col``, and a significance flag based on the unrounded p."""
    return [
        round_half_even(f"{test_col}.statistic", 6).alias("statistic"),
        round_half_even(f"{test_col}.p", 6).alias("p_value"),
        F.coalesce(F.col(f"{test_col}.p") < alpha, F.lit(False)).alias("significant"),
    ]


def with_welch(pairs: DataFrame) -> DataFrame:
    """Add ``welch``: the two-sided t-test for unequal variances, with its ``df``.

    The test is undefined (null) if either sample has a single value or both are constant.
    """
    sem_sq_a = "(a.value_variance / a.n_values)"
    sem_sq_b = "(b.value_variance / b.n_values)"
    stats = pairs.selectExpr(
        "*",
        f"try_divide(a.value_mean - b.value_mean, sqrt({sem_sq_a} + {sem_sq_b})) AS t",
        f"""try_divide(
            pow({sem_sq_a} + {sem_sq_b}, 2),
            try_divide(pow({sem_sq_a}, 2), a.n_values - 1) + try_divide(pow({sem_sq_b}, 2), b.n_values - 1)
        ) AS df""",
    )
    test_struct = F.struct(
        F.col("t").alias("statistic"),
        student_two_sided_p_value("t", "df").alias("p"),
        "df",
    )
    return stats.select(*pairs.columns, test_struct.alias("welch"))


def with_mann_whitney(pairs: DataFrame) -> DataFrame:
    """Add ``mann_whitney``: variant a's U statistic and two-sided p-value, from the pair's rank aggregates.

    The p-value is exact (``is_exact``) when either sample is small and there are no ties. Otherwise it uses
    the normal approximation with tie and continuity corrections.
    """
    n_value_pairs = "(double(a.n_values) * b.n_values)"
    n_pooled = "double(a.n_values + b.n_values)"
    n_small = "least(a.n_values, b.n_values)"
    n_large = "greatest(a.n_values, b.n_values)"
    variance = f"{n_value_pairs} * rank_spread / ({n_pooled} * ({n_pooled} - 1))"
    stats = pairs.selectExpr(
        "*",
        f"{n_value_pairs} / 2 + rank_excess AS u",
        f"NOT has_ties AND {n_small} <= {MAX_EXACT_SAMPLE_SIZE} AS is_exact",
        f"IF(abs(rank_excess) <= 0.5D, 0D, try_divide(abs(rank_excess) - 0.5D, sqrt({variance}))) AS z",
    )
    lower_u = F.expr(
        f"CASE WHEN is_exact THEN bigint(least(u, {n_value_pairs} - u)) END"
    )
    tail_prob = F.coalesce(
        exact_u_cdf(lower_u, F.expr(n_small), F.expr(n_large)), normal_survival("z")
    )
    return stats.withColumn("tail", tail_prob).selectExpr(
        *pairs.columns,
        "struct(u AS statistic, IF(tail > 0.5D, 1D, 2 * tail) AS p, is_exact) AS mann_whitney",
    )


def with_confidence_interval(pairs: DataFrame, confidence_level: float) -> DataFrame:
    """Add the ``mean_difference``, its ``std_error`` and the bounds ``ci_lower`` and ``ci_upper``.

    The standard error allows for unequal variances; the t quantile has n_a + n_b - 2 degrees of freedom.
    """
    stats = pairs.withColumns(
        {
            "difference": F.expr("a.value_mean - b.value_mean"),
            "std_error": F.expr(
                "sqrt(a.value_variance / a.n_values + b.value_variance / b.n_values)"
            ),
            "critical": student_quantile(
                (1 + confidence_level) / 2, "a.n_values + b.n_values - 2"
            ),
        }
    )
    bounds = stats.selectExpr(
        "*",
        "difference - critical * std_error AS low",
        "difference + critical * std_error AS high",
    )
    return bounds.select(
        *pairs.columns,
        round_half_even("difference", 2).alias("mean_difference"),
        "std_error",
        round_half_even("low", 2).alias("ci_lower"),
        round_half_even("high", 2).alias("ci_upper"),
    )


def cohens_d() -> Column:
    """Return the mean difference in pooled standard deviations: null for a single value, 0 for constant samples."""
    pooled_sd = """sqrt(try_divide(
        (a.n_values - 1) * a.value_variance + (b.n_values - 1) * b.value_variance, a.n_values + b.n_values - 2))"""
    return F.expr(
        f"IF({pooled_sd} = 0, 0D, try_divide(a.value_mean - b.value_mean, {pooled_sd}))"
    )


def with_effect_size(pairs: DataFrame) -> DataFrame:
    """Add Cohen's d as ``effect_d`` and its ``magnitude`` label."""
    # Integer data often puts d exactly on a threshold; the tolerance makes the label independent of summation order.
    cases = " ".join(
        f"WHEN abs(d) >= {threshold}D - 1e-12 THEN '{label}'"
        for label, threshold in MAGNITUDE_THRESHOLDS.items()
    )
    return pairs.withColumn("d", cohens_d()).select(
        *pairs.columns,
        round_half_even("d", 4).alias("effect_d"),
        F.expr(f"CASE {cases} ELSE 'negligible' END AS magnitude"),
    )
