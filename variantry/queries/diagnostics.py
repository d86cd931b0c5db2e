"""Outlier and variance diagnostics that check the assumptions behind an experiment's totals and tests."""

from pyspark.sql import DataFrame, SparkSession

from variantry.operators import robustness
from variantry.operators.statistics import diagnostics, two_sample
from variantry.queries.common import SAMPLES_SQL, load_revenue_samples
from variantry.settings import DEFAULT_SETTINGS

OUTLIER_ROWS_SQL = f"""
    WITH {SAMPLES_SQL},
    fences AS (
        SELECT experiment_id, user_group, quantile_cont(net, 0.25) AS q1, quantile_cont(net, 0.75) AS q3,
               q1 - 3 * (q3 - q1) AS lower_fence, q3 + 3 * (q3 - q1) AS upper_fence
        FROM samples GROUP BY 1, 2 HAVING count(*) >= 8 AND q1 < q3)
    SELECT experiment_id, user_group, obs_date, net AS net_revenue, lower_fence, upper_fence
    FROM samples JOIN fences USING (experiment_id, user_group) WHERE net NOT BETWEEN lower_fence AND upper_fence"""


def outlier_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find extreme net revenue outliers within each variant, such as data entry errors or bulk orders.

    Returns one row per outlier with its Tukey fences, set three interquartile ranges beyond the variant's
    exact quartiles. Variants with fewer than eight values or a zero interquartile range are skipped.
    """
    return (
        diagnostics.with_outlier_flags(load_revenue_samples(spark, tables_dir))
        .filter("is_outlier")
        .selectExpr(
            "experiment_id",
            "user_group",
            "obs_date",
            "value AS net_revenue",
            "lower_fence",
            "upper_fence",
        )
    )


def outlier_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check whether removing outliers changes an experiment's recommendation or winner.

    The winner is chosen by total, so a single extreme day can determine it. Returns one row per experiment that has
    a decision and :func:`outlier_rows`, with the decision on all rows, the decision without outliers (``clean_``
    columns) and a ``changed`` flag.
    """
    return robustness.measure_outlier_impact(load_revenue_samples(spark, tables_dir))


def equal_spread_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the Brown-Forsythe test for equal variance of net revenue across variants.

    Returns one row per experiment with two or more variants. A ``significant`` result means that an offer makes
    revenue less predictable, and that ANOVA and Cohen's d, which pool the variances, should be interpreted with care.
    """
    return diagnostics.brown_forsythe(load_revenue_samples(spark, tables_dir)).select(
        "experiment_id",
        "anova.df_between",
        "anova.df_within",
        *two_sample.verdict("anova", DEFAULT_SETTINGS.significance_level),
    )
