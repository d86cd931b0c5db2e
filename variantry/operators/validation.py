"""Data-quality checks on raw, string-typed experiment rows.

Checks never raise: a failure is recorded as a finding for its experiment and does not affect the others.
Errors exclude an experiment from the analysis; warnings don't.

=====================  ========  ==================================================================
check code             severity  fails when
=====================  ========  ==================================================================
``empty``              error     the experiment has no rows; all other checks are skipped
``missing_<column>``   error     a cell is null or a missing-value marker, like 'N/A'
``bad_date``           error     a date matches no accepted format, or is not a valid date
``bad_buyers``         error     a buyer count is not an integer of at most nine digits
``negative_buyers``    error     a buyer count is negative
``bad_<money column>`` error     an amount is not unsigned whole reais, like 'R$ 12.480'
``too_few_groups``     error     there are fewer than two variants
``partner_count``      error     there is not exactly one partner
``duplicate_rows``     warning   rows are identical in all seven data columns
=====================  ========  ==================================================================
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from variantry.functions.cells import (
    CELLS,
    MONEY_CELLS,
    parse_date,
    is_integer,
    is_whole_money,
    null_if_missing,
)

MIN_VARIANTS = 2
ROW_HASH_COLUMNS = ("line_high", "line_low")

# All cell-level error codes.
CELL_ERROR_CODES = (
    *(f"missing_{cell}" for cell in CELLS),
    "bad_date",
    "bad_buyers",
    "negative_buyers",
    *(f"bad_{cell}" for cell in MONEY_CELLS),
)


def nullify_missing_markers(rows: DataFrame) -> DataFrame:
    """Replace every missing-value marker with null."""
    return rows.withColumns({cell: null_if_missing(cell) for cell in CELLS})


def with_cell_errors(rows: DataFrame) -> DataFrame:
    """Add ``faults``: the row's comma-separated cell error codes in column order, or '' if the row is valid."""
    return rows.withColumn("faults", F.concat_ws(",", *map(_cell_error_code, CELLS)))


def get_invalid_rows(rows: DataFrame) -> DataFrame:
    """Return the rows with at least one invalid cell, unchanged, with their error codes as ``reasons``."""
    return (
        with_cell_errors(rows)
        .filter("faults != ''")
        .select(*rows.columns, F.split("faults", ",").alias("reasons"))
    )


def with_row_hash(rows: DataFrame) -> DataFrame:
    """Add ``ROW_HASH_COLUMNS``: a 128-bit hash of the seven data columns, treating all missing values as equal."""
    cells = [F.coalesce(null_if_missing(cell), F.lit("")) for cell in CELLS]
    return rows.withColumns(
        {
            column: F.xxhash64(F.lit(seed), *cells)
            for seed, column in enumerate(ROW_HASH_COLUMNS)
        }
    )


def find_duplicate_rows(rows: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per duplicate group, reusing the row hash if present; ``n_extra`` is the group size minus one."""
    hashed_rows = (
        rows if set(ROW_HASH_COLUMNS) <= set(rows.columns) else with_row_hash(rows)
    )
    grouped = hashed_rows.groupBy("experiment_id", *ROW_HASH_COLUMNS)
    return (
        grouped.agg((F.count("*") - 1).alias("n_extra"), *aggregates)
        .filter("n_extra > 0")
        .drop(*ROW_HASH_COLUMNS)
    )


def check_experiments(
    flagged_rows: DataFrame, catalog: DataFrame | None = None
) -> DataFrame:
    """Return one row per experiment with ``n_rows`` and ``errors``, an array of (check_code, n_found).

    Args:
        flagged_rows: rows with a ``faults`` column; see :func:`with_cell_errors`.
        catalog: if given, catalog experiments with no rows are included, and ``in_catalog`` is added.
    """
    # Pre-aggregate so that the distinct counts process only a few rows per experiment, regardless of its size.
    label_columns = [
        null_if_missing(cell).alias(cell) for cell in ("user_group", "partner")
    ]
    counts = flagged_rows.groupBy("experiment_id", *label_columns, "faults").agg(
        F.count("*").alias("n_rows")
    )
    experiments = counts.groupBy("experiment_id").agg(
        F.count_distinct("user_group").alias("n_groups"),
        F.count_distinct("partner").alias("n_partners"),
        F.sum("n_rows").alias("n_rows"),
        *(
            F.expr(f"sum(IF(find_in_set('{code}', faults) > 0, n_rows, 0)) AS {code}")
            for code in CELL_ERROR_CODES
        ),
    )
    base_columns = ["experiment_id"]
    if catalog is not None:
        base_columns.append("in_catalog")
        catalog_ids = catalog.select("experiment_id", F.lit(True).alias("in_catalog"))
        experiments = experiments.join(catalog_ids, "experiment_id", "full").fillna(
            {"in_catalog": False}
        )

    checks = [
        ("empty", "n_rows IS NULL", "0L"),
        ("too_few_groups", f"n_groups < {MIN_VARIANTS}", "n_groups"),
        ("partner_count", "n_partners != 1", "n_partners"),
        *((code, f"{code} > 0", code) for code in CELL_ERROR_CODES),
    ]
    errors_sql = ", ".join(
        f"CASE WHEN {condition} THEN struct('{code}' AS check_code, {n_found} AS n_found) END"
        for code, condition, n_found in sorted(checks)
    )
    return experiments.selectExpr(
        *base_columns,
        "nvl(n_rows, 0) AS n_rows",
        f"array_compact(array({errors_sql})) AS errors",
    )


def with_warnings(check_results: DataFrame, rows: DataFrame) -> DataFrame:
    """Add ``warnings`` to :func:`check_experiments` output. Separate because only this step shuffles every row hash."""
    duplicate_counts = (
        find_duplicate_rows(rows)
        .groupBy("experiment_id")
        .agg(F.sum("n_extra").alias("n_extra"))
    )
    warning_sql = "struct('duplicate_rows' AS check_code, n_extra AS n_found)"
    return check_results.join(duplicate_counts, "experiment_id", "left").selectExpr(
        *check_results.columns,
        f"IF(n_extra > 0, array({warning_sql}), array()) AS warnings",
    )


def findings(check_results: DataFrame) -> DataFrame:
    """Explode each experiment's ``errors`` and ``warnings`` into one row per failed check."""
    findings_sql = ", ".join(
        f"transform({severity}s, f -> struct(f.check_code, '{severity}' AS severity, f.n_found))"
        for severity in ("error", "warning")
    )
    return check_results.selectExpr("experiment_id", f"inline(concat({findings_sql}))")


def summarize_validation(check_results: DataFrame) -> DataFrame:
    """Return each experiment's ``is_valid`` flag and its sorted error and warning codes."""
    return check_results.selectExpr(
        "* EXCEPT (errors, warnings)",
        "size(errors) = 0 AS is_valid",
        "errors.check_code AS error_codes",
        "warnings.check_code AS warning_codes",
    )


def get_valid_experiments(check_results: DataFrame) -> DataFrame:
    """Return the ``experiment_id`` of each experiment with no validation errors."""
    return check_results.filter("size(errors) = 0").select("experiment_id")


def find_mixed_partner_experiments(rows: DataFrame) -> DataFrame:
    """Return the experiments that don't have exactly one partner, along with their partners."""
    counts = rows.groupBy(
        "experiment_id", null_if_missing("partner").alias("partner")
    ).agg(F.count("*").alias("n_rows"))
    non_null_filter = "FILTER (WHERE partner IS NOT NULL)"
    experiments = counts.groupBy("experiment_id").agg(
        F.count("partner").alias("n_partners"),
        F.sort_array(F.collect_list("partner")).alias("partners"),
        F.expr(
            f"min_by(partner, struct(-n_rows, partner)) {non_null_filter} AS main_partner"
        ),
        F.expr(f"sum(n_rows) - nvl(max(n_rows) {non_null_filter}, 0) AS n_other_rows"),
    )
    return experiments.filter("n_partners != 1")


def _cell_error_code(cell: str) -> Column:
    """Return the cell's error code, or null if it is valid."""
    error_code = F.when(null_if_missing(cell).isNull(), f"missing_{cell}")
    if cell == "date_text":
        return error_code.when(parse_date(cell).isNull(), "bad_date")
    if cell == "buyers":
        return error_code.when(~is_integer(cell), "bad_buyers").when(
            F.col(cell).try_cast("int") < 0, "negative_buyers"
        )
    if cell in MONEY_CELLS:
        return error_code.when(~is_whole_money(cell), f"bad_{cell}")
    return error_code
