"""Parse raw string columns into typed observations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from variantry.functions.cells import (
    MONEY_CELLS,
    parse_date,
    is_ambiguous_date,
    parse_money_lenient,
    null_if_missing,
    parse_whole_money,
)
from variantry.functions.numbers import safe_ratio
from variantry.operators.statistics.samples import NET_REVENUE

# Row-level ratios, as (numerator, denominator, decimal places).
ROW_RATIOS = {
    "sales_per_buyer": ("total_sales", "buyers", 2),
    "commission_per_buyer": ("commission", "buyers", 2),
    "cashback_per_buyer": ("cashback", "buyers", 2),
    "net_revenue_per_buyer": ("net_revenue", "buyers", 2),
    "commission_pct": ("commission", "total_sales", 4),
    "cashback_pct": ("cashback", "commission", 4),
    "net_margin": ("net_revenue", "total_sales", 4),
}


def cast_columns(rows: DataFrame) -> DataFrame:
    """Parse ``date_text`` into ``obs_date``, and cast ``buyers`` and the money columns to numeric types.

    The input must be valid or include a ``faults`` column, in which case invalid rows get nulls in the cast columns.
    """
    casts = {
        "date_text": parse_date("date_text"),
        "buyers": F.col("buyers").try_cast("long"),
        **{column: parse_whole_money(column) for column in MONEY_CELLS},
    }
    if "faults" in rows.columns:
        casts = {
            column: F.when(F.col("faults") == "", expr)
            for column, expr in casts.items()
        }
    return rows.withColumns(casts).withColumnRenamed("date_text", "obs_date")


def with_row_ratios(observations: DataFrame) -> DataFrame:
    """Add ``net_revenue`` and the seven row-level ratios."""
    with_net_revenue = observations.withColumn("net_revenue", F.expr(NET_REVENUE))
    return with_net_revenue.withColumns(
        {name: safe_ratio(*definition) for name, definition in ROW_RATIOS.items()}
    )


def parse_row_dates(rows: DataFrame) -> DataFrame:
    """Return each row's parsed date, its parse status and a flag for ambiguous day/month order."""
    parsed = rows.select(
        "row_id",
        null_if_missing("date_text").alias("cell"),
        parse_date("date_text").alias("obs_date"),
        is_ambiguous_date("date_text").alias("is_ambiguous"),
    )
    status_sql = "CASE WHEN cell IS NULL THEN 'missing' WHEN obs_date IS NULL THEN 'bad' ELSE 'ok' END AS status"
    return parsed.selectExpr("row_id", "obs_date", status_sql, "is_ambiguous")


def parse_row_amounts(rows: DataFrame) -> DataFrame:
    """Parse each row's three amounts, allowing cents and signs, and count non-missing values that fail to parse."""
    parsed = rows.select(
        "row_id",
        *(parse_money_lenient(column).alias(column) for column in MONEY_CELLS),
        *(null_if_missing(column).alias(f"{column}_text") for column in MONEY_CELLS),
    )
    error_count_sql = " + ".join(
        f"bigint({column} IS NULL AND {column}_text IS NOT NULL)"
        for column in MONEY_CELLS
    )
    return parsed.selectExpr(
        "row_id", *MONEY_CELLS, f"{error_count_sql} AS n_unreadable"
    )
