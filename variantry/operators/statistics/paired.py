"""Paired daily comparisons between the winner and each other variant.

Variants run concurrently, so day effects such as weekends or campaigns affect all of them. The overall tests
treat these as noise. Pairing cancels them out by using only the daily difference (``lead``): the winner's
mean minus the other variant's on each shared day. Rows are first aggregated by variant and day, so window
partition sizes do not depend on the number of observations.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from variantry.functions.distributions import (
    student_quantile,
    student_two_sided_p_value,
)
from variantry.operators.statistics.inference import N_PAIRS
from variantry.operators.statistics.samples import Samples, compute_daily_sums
from variantry.operators.statistics.two_sample import verdict
from variantry.settings import DEFAULT_SETTINGS, AnalysisSettings

_PAIR_KEY = ("experiment_id", "winning_variant", "rival")
# Unexplained variance (1 - r^2) below this threshold is treated as rounding error.
_PERFECT_FIT_TOLERANCE = 1e-12


def compute_daily_differences(samples: Samples) -> DataFrame:
    """Compute ``lead``, the winner's mean minus that of each ``rival``, for every ``obs_date`` they share."""
    experiment_window = Window.partitionBy("experiment_id")
    daily_stats = compute_daily_sums(samples).withColumns(
        {
            "day_mean": F.col("value_sum") / F.col("n_values"),
            "total": F.sum("value_sum").over(
                Window.partitionBy("experiment_id", "user_group")
            ),
            "variant_no": F.dense_rank().over(experiment_window.orderBy("user_group")),
        }
    )
    daily_with_winner = daily_stats.withColumns(
        {
            "winning_variant": F.min_by(
                "user_group", F.struct(-F.col("total"), "user_group")
            ).over(experiment_window),
            "n_variants": F.max("variant_no").over(experiment_window).cast("long"),
        }
    )
    is_winner = F.col("user_group") == F.col("winning_variant")
    winner_mean = F.max(F.when(is_winner, F.col("day_mean"))).over(
        Window.partitionBy("experiment_id", "obs_date")
    )
    differences = daily_with_winner.withColumn(
        "lead", winner_mean - F.col("day_mean")
    ).filter(~is_winner)
    return (
        differences.withColumnRenamed("user_group", "rival")
        .select(*_PAIR_KEY, "n_variants", "obs_date", "lead")
        .dropna()
    )


def run_paired_tests(
    samples: Samples, settings: AnalysisSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run a paired t-test on the daily means of the winner and each other variant, with a confidence interval.

    The winner is selected post hoc, so the Bonferroni correction uses the total number of variant pairs.
    The test is undefined (null) for a single day or a constant difference.
    """
    pairs = (
        compute_daily_differences(samples)
        .groupBy(*_PAIR_KEY, "n_variants")
        .agg(
            F.count("*").alias("n_days"),
            F.count_if(F.col("lead") > 0).alias("n_days_ahead"),
            F.avg("lead").alias("mean_lead"),
            F.sqrt(F.var_samp("lead") / F.count("*")).alias("std_error"),
        )
    )
    stats = pairs.withColumns(
        {
            "t": F.try_divide("mean_lead", "std_error"),
            "margin": student_quantile(
                (1 + settings.confidence_level) / 2, "n_days - 1"
            )
            * F.col("std_error"),
        }
    )
    test_struct = F.struct(
        F.col("t").alias("statistic"),
        student_two_sided_p_value("t", "n_days - 1").alias("p"),
    )
    return stats.withColumn("test", test_struct).select(
        *_PAIR_KEY,
        "n_days",
        "n_days_ahead",
        "mean_lead",
        (F.col("mean_lead") - F.col("margin")).alias("ci_lower"),
        (F.col("mean_lead") + F.col("margin")).alias("ci_upper"),
        *verdict("test", settings.significance_level / F.expr(N_PAIRS)),
    )


def run_trend_tests(
    samples: Samples, settings: AnalysisSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a least-squares trend to the daily differences of each pair with three or more shared days.

    ``trend`` is 'fading' or 'growing' if the slope differs significantly from 0, and 'steady' otherwise.
    A perfect linear fit has no residual variance to test against, so it is classified by its slope alone.
    """
    differences = compute_daily_differences(samples).withColumn(
        "day", F.unix_date("obs_date")
    )
    fits = differences.groupBy(*_PAIR_KEY).agg(
        F.count("*").alias("n_days"),
        F.regr_slope("lead", "day").alias("lead_per_day"),
        F.expr(
            "try_divide(covar_pop(lead, day), stddev_pop(lead) * stddev_pop(day)) AS r"
        ),
    )
    t_statistic = f"CASE WHEN 1 - r * r > {_PERFECT_FIT_TOLERANCE} THEN r * sqrt((n_days - 2) / (1 - r * r)) END"
    test_struct = F.struct(
        F.col("t").alias("statistic"),
        student_two_sided_p_value("t", "n_days - 2").alias("p"),
    )
    test_results = (
        fits.filter("n_days >= 3")
        .withColumn("t", F.expr(t_statistic))
        .withColumn("test", test_struct)
        .select(
            *_PAIR_KEY,
            "n_days",
            "lead_per_day",
            *verdict("test", settings.significance_level),
        )
    )
    return test_results.selectExpr(
        "* EXCEPT (significant)",
        """
        CASE WHEN lead_per_day = 0 OR (p_value IS NOT NULL AND NOT significant) THEN 'steady'
             WHEN lead_per_day < 0 THEN 'fading'
             ELSE 'growing'
        END AS trend""",
    )
