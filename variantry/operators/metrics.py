"""Compute business metrics per variant."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from variantry.functions.cells import parse_money_lenient, null_if_missing
from variantry.functions.numbers import safe_ratio
from variantry.operators.statistics.samples import NET_REVENUE

VARIANT_KEY = ("experiment_id", "user_group")

# SQL expression for each measure, evaluated on a typed observation.
MEASURES = {
    "buyers": "buyers",
    "sales": "double(total_sales)",
    "commission": "double(commission)",
    "cashback": "double(cashback)",
    "net_revenue": f"double({NET_REVENUE})",
}

# Ratios of variant totals, as (numerator, denominator, decimal places).
VARIANT_RATIOS = {
    **{
        f"{name}_per_buyer": (f"total_{name}", "total_buyers", 2)
        for name in MEASURES
        if name != "buyers"
    },
    "commission_rate": ("total_commission", "total_sales", 4),
    "cashback_rate": ("total_cashback", "total_sales", 4),
    "net_margin": ("total_net_revenue", "total_sales", 4),
}

_AGGREGATES = {
    **{f"total_{name}": f"nvl(sum({expr}), 0)" for name, expr in MEASURES.items()},
    **{f"avg_daily_{name}": f"avg({expr})" for name, expr in MEASURES.items()},
    **{f"std_{name}": f"stddev_samp({expr})" for name, expr in MEASURES.items()},
    "experiment_days": "count(buyers)",
}

METRICS = (*_AGGREGATES, *VARIANT_RATIOS)


def metric_aggregates(*names: str) -> list[Column]:
    """Return aggregate expressions that compute the named metrics over a variant's observations."""
    return [F.expr(f"{_AGGREGATES[name]} AS {name}") for name in names]


def compute_business_metrics(observations: DataFrame) -> DataFrame:
    """Compute all 23 metrics per variant in a single aggregation. Nulls are ignored separately for each measure."""
    variants = observations.filter("user_group IS NOT NULL").groupBy(*VARIANT_KEY)
    totals = variants.agg(*metric_aggregates(*_AGGREGATES))
    return totals.withColumns(
        {name: safe_ratio(*definition) for name, definition in VARIANT_RATIOS.items()}
    )


def compute_unvalidated_sums(rows: DataFrame) -> DataFrame:
    """Sum commission and cashback per variant from raw text rows, and count the rows missing either amount."""
    amounts = rows.filter(null_if_missing("user_group").isNotNull()).select(
        *VARIANT_KEY,
        *(
            parse_money_lenient(column).alias(column)
            for column in ("commission", "cashback")
        ),
    )
    return amounts.groupBy(*VARIANT_KEY).agg(
        F.count("*").alias("n_rows"),
        *metric_aggregates("total_commission", "total_cashback"),
        F.expr("count_if(commission IS NULL OR cashback IS NULL) AS n_incomplete"),
    )


def compute_lift_over_lowest_cashback(observations: DataFrame) -> DataFrame:
    """Compute each variant's lift in per-row means over the baseline, the variant with the lowest cashback rate."""
    lift_measures = ("buyers", "sales", "net_revenue")
    complete_rows = observations.dropna(
        subset=["user_group", "buyers", "commission", "cashback", "total_sales"]
    )
    variants = complete_rows.groupBy(*VARIANT_KEY).agg(
        *metric_aggregates(
            "total_cashback",
            "total_sales",
            *(f"avg_daily_{name}" for name in lift_measures),
        )
    )
    with_rates = variants.filter("total_sales > 0").selectExpr(
        "*", "total_cashback / total_sales AS cashback_rate"
    )
    rate_window = Window.partitionBy("experiment_id").orderBy(
        "cashback_rate", "user_group"
    )
    with_baseline = with_rates.withColumn(
        "base", F.first(F.struct(*with_rates.columns)).over(rate_window)
    )
    return with_baseline.filter("user_group != base.user_group").selectExpr(
        *VARIANT_KEY,
        "base.user_group AS baseline",
        "cashback_rate",
        *(
            f"try_divide(avg_daily_{name} - base.avg_daily_{name}, abs(base.avg_daily_{name})) AS {name}_growth"
            for name in lift_measures
        ),
        "avg_daily_net_revenue > base.avg_daily_net_revenue AS pays_off",
    )
