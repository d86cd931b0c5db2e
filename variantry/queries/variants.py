"""Descriptive statistics and rankings for variants, prior to hypothesis testing."""

from pyspark.sql import DataFrame, SparkSession

from variantry.operators import decisions, metrics
from variantry.operators.statistics import normality, ranks, samples
from variantry.queries.common import SAMPLES_SQL, observations, load_revenue_samples

_MEASURES_SQL = {
    "buyers": "buyers",
    "sales": "total_sales",
    "commission": "commission",
    "cashback": "cashback",
    "net_revenue": "commission - cashback",
}
_RATIOS_SQL = """
    round_even(total_sales / nullif(total_buyers, 0) * 1e2, 0) / 1e2 AS sales_per_buyer,
    round_even(total_commission / nullif(total_buyers, 0) * 1e2, 0) / 1e2 AS commission_per_buyer,
    round_even(total_cashback / nullif(total_buyers, 0) * 1e2, 0) / 1e2 AS cashback_per_buyer,
    round_even(total_net_revenue / nullif(total_buyers, 0) * 1e2, 0) / 1e2 AS net_revenue_per_buyer,
    round_even(total_commission / nullif(total_sales, 0) * 1e4, 0) / 1e4 AS commission_rate,
    round_even(total_cashback / nullif(total_sales, 0) * 1e4, 0) / 1e4 AS cashback_rate,
    round_even(total_net_revenue / nullif(total_sales, 0) * 1e4, 0) / 1e4 AS net_margin"""

VARIANT_METRICS_SQL = f"""
    SELECT * REPLACE (total_buyers::BIGINT AS total_buyers), {_RATIOS_SQL}
    FROM (
        SELECT experiment_id, user_group,
               {", ".join(f"coalesce(sum({sql}), 0)::DOUBLE AS total_{name}" for name, sql in _MEASURES_SQL.items())},
               {", ".join(f"avg({sql}) AS avg_daily_{name}" for name, sql in _MEASURES_SQL.items())},
               {", ".join(f"stddev_samp({sql}) AS std_{name}" for name, sql in _MEASURES_SQL.items())},
               count(buyers) AS experiment_days
        FROM variant_days WHERE user_group IS NOT NULL GROUP BY 1, 2)"""


def variant_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute 23 business metrics: totals, daily means, standard deviations, per-buyer amounts and rates.

    Returns one row per variant. Daily means are averaged over rows, and ``experiment_days`` counts rows with
    non-null ``buyers``. Ratios are computed from totals, with per-buyer amounts rounded to two decimals and
    fractions of sales to four.
    """
    return metrics.compute_business_metrics(observations(spark, tables_dir))


SAMPLE_STATISTICS_SQL = f"""
    WITH {SAMPLES_SQL}
    SELECT experiment_id, user_group, row_number() OVER (PARTITION BY experiment_id ORDER BY user_group) AS variant_no,
           n AS n_values, total AS value_sum, mean AS value_mean, variance AS value_variance,
           low::DOUBLE AS value_min, high::DOUBLE AS value_max
    FROM variants"""


def variant_sample_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the count, sum, mean, variance and range of each variant's net revenue, the metric all tests use.

    Returns one row per variant with a non-empty sample. ``variant_no`` is its position when ordered by name.
    Variance is the sample variance (denominator n - 1).
    """
    moments = samples.compute_moments(load_revenue_samples(spark, tables_dir))
    stat_columns = moments.drop(*metrics.VARIANT_KEY).columns
    return moments.select(
        *metrics.VARIANT_KEY,
        samples.variant_number().alias("variant_no"),
        *stat_columns,
    )


def approx_revenue_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute five approximate quantiles of each variant's net revenue to reveal skew that the mean hides.

    Returns one row per variant. Count and range are exact. Each quantile is an observed value, with a rank error
    of at most 0.1% of the sample size.
    """
    return samples.approximate_quantiles(load_revenue_samples(spark, tables_dir))


POOLED_MID_RANKS_SQL = f"""
    WITH {SAMPLES_SQL},
    placed AS (SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY net) AS place FROM samples)
    SELECT DISTINCT experiment_id, user_group, net AS net_revenue,
           count(*) OVER (PARTITION BY experiment_id, net, user_group) AS n_rows,
           count(*) OVER ties AS n_tied, avg(place) OVER ties AS mid_rank
    FROM placed WINDOW ties AS (PARTITION BY experiment_id, net)"""


def pooled_mid_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank net revenue values within each experiment, assigning the average rank to ties.

    Returns one row per variant and distinct value. ``n_rows`` is the value's frequency within the variant, and
    ``n_tied`` is its frequency across the experiment.
    """
    return ranks.pooled_ranks(load_revenue_samples(spark, tables_dir)).selectExpr(
        *metrics.VARIANT_KEY, "value AS net_revenue", "n_rows", "n_tied", "mid_rank"
    )


def normal_quantile_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute normal Q-Q plot points for each variant's net revenue to help interpret its normality test.

    Returns one row per value for each variant tested for normality. Plotted against ``normal_score``, a normal
    sample forms a straight line and a skewed sample forms a curve.
    """
    return normality.compute_qq_points(
        load_revenue_samples(spark, tables_dir)
    ).withColumnRenamed("value", "net_revenue")


VARIANT_STANDINGS_SQL = f"""
    WITH {SAMPLES_SQL}
    SELECT experiment_id, user_group, total AS total_net_revenue,
           row_number() OVER (PARTITION BY experiment_id ORDER BY total DESC, user_group) AS place,
           CASE place WHEN 1 THEN 'winner' WHEN 2 THEN 'runner_up' ELSE 'other' END AS standing,
           max(total) OVER (PARTITION BY experiment_id) - total AS gap_to_winner
    FROM variants"""


def rank_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank each experiment's variants by total net revenue and compute their gap to the winner.

    Returns one row per variant. ``standing`` is 'winner', 'runner_up' or 'other'. Totals are biased toward
    variants that ran longer; ``unequal_exposure_audit`` identifies the affected experiments.
    """
    rankings = decisions.variant_standings(
        samples.compute_moments(load_revenue_samples(spark, tables_dir)),
        ["experiment_id"],
    )
    return rankings.withColumnRenamed("value_sum", "total_net_revenue")


CASHBACK_TRADEOFF_SQL = """
    WITH offers AS (
        SELECT experiment_id, user_group, sum(cashback)::DOUBLE / sum(total_sales) AS rate,
               avg(buyers) AS mean_buyers, avg(total_sales) AS sales, avg(commission - cashback) AS net
        FROM variant_days WHERE user_group IS NOT NULL AND buyers + commission + cashback + total_sales IS NOT NULL
        GROUP BY 1, 2 HAVING sum(total_sales) > 0),
    cheapest AS (
        SELECT * FROM offers QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY rate, user_group) = 1)
    SELECT experiment_id, o.user_group, c.user_group AS baseline, o.rate AS cashback_rate,
           (o.mean_buyers - c.mean_buyers) / nullif(abs(c.mean_buyers), 0) AS buyers_growth,
           (o.sales - c.sales) / nullif(abs(c.sales), 0) AS sales_growth,
           (o.net - c.net) / nullif(abs(c.net), 0) AS net_revenue_growth, o.net > c.net AS pays_off
    FROM offers o JOIN cheapest c USING (experiment_id) WHERE o.user_group != c.user_group"""


def cashback_tradeoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each variant's lift in buyers, sales and net revenue over the lowest-cashback variant.

    ``baseline`` is the variant with the lowest cashback-to-sales ratio. Returns one row per non-baseline variant,
    with the relative lift in its per-row means. Incomplete rows and variants without sales are excluded.
    """
    return metrics.compute_lift_over_lowest_cashback(observations(spark, tables_dir))
