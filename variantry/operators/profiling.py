"""Profile data before analysis: completeness, distinct counts and inferred types."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from variantry.functions.cells import (
    CELLS,
    MISSING_MARKERS,
    is_whole_money,
    null_if_missing,
)
from variantry.functions.csv_text import split_cells

# A HyperLogLog sketch of 2^14 buckets has a relative standard error of 0.8%.
_SKETCH_BITS = 14


def compute_column_profiles(rows: DataFrame) -> DataFrame:
    """Count nulls, missing-value markers, non-missing values and distinct values in each experiment's seven columns."""
    cells = rows.unpivot("experiment_id", list(CELLS), "column_name", "cell")
    value_counts = cells.groupBy("experiment_id", "column_name", "cell").agg(
        F.count("*").alias("n")
    )
    return (
        value_counts.withColumn("filled", null_if_missing("cell"))
        .groupBy("experiment_id", "column_name")
        .agg(
            F.expr("sum(IF(cell IS NULL, n, 0)) AS n_null"),
            F.expr("sum(IF(cell IS NOT NULL AND filled IS NULL, n, 0)) AS n_markers"),
            F.expr("sum(IF(filled IS NOT NULL, n, 0)) AS n_filled"),
            F.count("filled").alias("n_distinct"),
        )
    )


def compute_approx_profiles(rows: DataFrame) -> DataFrame:
    """Compute non-missing and approximate distinct counts for each column, per partner and overall.

    The input is scanned once: the overall counts come from merging the per-partner sketches.
    """
    columns = [column for column in CELLS if column != "partner"]
    sketches = (
        rows.select(*(null_if_missing(column).alias(column) for column in CELLS))
        .groupBy("partner")
        .agg(
            *(
                F.expr(
                    f"struct(count({name}) AS n_filled, hll_sketch_agg({name}, {_SKETCH_BITS}) AS sketch) AS {name}"
                )
                for name in columns
            )
        )
    )
    unpivoted = sketches.unpivot("partner", columns, "column_name", "profile")
    merged = unpivoted.groupingSets(
        [["partner", "column_name"], ["column_name"]], "partner", "column_name"
    ).agg(
        F.expr("IF(grouping(partner) = 1, 'all', 'partner') AS coverage"),
        F.expr("sum(profile.n_filled) AS n_filled"),
        F.expr("hll_sketch_estimate(hll_union_agg(profile.sketch)) AS approx_distinct"),
    )
    return merged.select(
        "coverage", "partner", "column_name", "n_filled", "approx_distinct"
    )


def compute_file_profiles(parsed: DataFrame) -> DataFrame:
    """Profile every column of each ``parsed`` file that has records, even if its header is invalid.

    Single-chunk files are profiled within their partition. Only multi-chunk files shuffle their distinct values.
    """
    chunk_profiles = _profile_chunk_columns(parsed).withColumns(
        {
            "all_integer": F.forall("cells", lambda cell: cell.rlike(r"\A-?[0-9]+\z")),
            "all_money": F.forall("cells", is_whole_money),
            "n_counted": F.expr("IF(is_whole_file, size(cells), 0)"),
        }
    )
    exploded = chunk_profiles.selectExpr(
        "*", "posexplode_outer(IF(is_whole_file, NULL, cells)) AS (position, cell)"
    )
    column_profiles = exploded.groupBy(
        "file_id", "column_no", "raw_header", "n_rows"
    ).agg(
        F.expr("sum(IF(position > 0, 0, n_filled)) AS n_filled"),
        (F.max("n_counted") + F.count_distinct("cell")).alias("n_distinct"),
        F.bool_and("all_integer").alias("all_integer"),
        F.bool_and("all_money").alias("all_money"),
    )
    return column_profiles.selectExpr(
        "* EXCEPT (all_integer, all_money)",
        """
        CASE WHEN n_filled = 0 THEN 'empty' WHEN all_integer THEN 'integer' WHEN all_money THEN 'money' ELSE 'text'
        END AS apparent_type""",
    )


def _profile_chunk_columns(parsed: DataFrame) -> DataFrame:
    """Return one row per chunk and column, with its non-missing count and its distinct non-missing ``cells``."""
    chunks = parsed.select(
        "file_id",
        "raw_headers",
        F.col("n_records").alias("n_rows"),
        (F.size("records") == F.col("n_records")).alias("is_whole_file"),
        F.when(F.col("n_records") > 0, F.transform("records", split_cells)).alias(
            "grid"
        ),
    )
    transpose_sql = """transform(raw_headers, (raw_header, i) ->
        struct(i + 1L AS column_no, raw_header, transform(grid, record -> get(record, i)) AS cells))"""
    non_missing = chunks.selectExpr(
        "*", f"inline(CASE WHEN grid IS NOT NULL THEN {transpose_sql} END)"
    ).withColumn("cells", F.filter("cells", lambda cell: ~cell.isin(*MISSING_MARKERS)))
    return non_missing.withColumns(
        {"n_filled": F.size("cells"), "cells": F.array_distinct("cells")}
    )
