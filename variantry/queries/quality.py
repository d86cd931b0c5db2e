"""Data quality queries on raw experiment rows: validation findings and summaries, invalid rows and profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from variantry.operators import metrics, preparation, profiling, validation
from variantry.queries.common import (
    CELL_COLUMNS,
    CELLS_SQL,
    MISSING_SQL,
    MONEY_COLUMNS,
    SPACE_SQL,
    read_catalog_entries,
    resolve_output_dir,
    read_text_rows,
)
from variantry.sources.store import Store


def _parse_date_sql(form: str) -> str:
    """Build SQL that parses ``date_text`` as a date only if it round-trips through the given format."""
    parsed_sql = f"try_strptime(date_text, '{form}')"
    return f"CASE WHEN strftime({parsed_sql}, '{form}') = date_text AND year({parsed_sql}) >= 1 THEN {parsed_sql}::DATE END"


def _parse_amount_sql(cell: str) -> str:
    amount_pattern = rf"^(?:R\$)?{SPACE_SQL}*([+-]?[0-9]+(?:\.[0-9]+)?){SPACE_SQL}*$"
    return f"try_cast(regexp_extract(replace(replace({cell}, '.', ''), ',', '.'), '{amount_pattern}', 1) AS DOUBLE)"


_DATE_FORMATS = ("%Y-%m-%d", "%Y/%m/%d", "%Y-%m-%d %H:%M:%S", "%m/%d/%Y", "%d/%m/%Y")
_PARSE_DATE_SQL = f"coalesce({', '.join(map(_parse_date_sql, _DATE_FORMATS))})"
_MONEY_ERRORS_SQL = ", ".join(
    rf"""CASE WHEN {cell} IS NULL THEN 'missing_{cell}'
              WHEN NOT regexp_full_match({cell}, 'R\${SPACE_SQL}*[0-9.]*[0-9][0-9.]*') THEN 'bad_{cell}' END"""
    for cell in MONEY_COLUMNS
)

VALIDATED_ROWS_SQL = f"""
    {CELLS_SQL},
    judged AS (
        SELECT *, list_filter([
            CASE WHEN date_text IS NULL THEN 'missing_date_text' WHEN {_PARSE_DATE_SQL} IS NULL THEN 'bad_date' END,
            CASE WHEN user_group IS NULL THEN 'missing_user_group' END,
            CASE WHEN partner IS NULL THEN 'missing_partner' END,
            CASE WHEN buyers IS NULL THEN 'missing_buyers'
                 WHEN NOT regexp_full_match(buyers, '-?[0-9]{{1,9}}') THEN 'bad_buyers'
                 WHEN try_cast(buyers AS BIGINT) < 0 THEN 'negative_buyers' END,
            {_MONEY_ERRORS_SQL}], lambda code: code IS NOT NULL) AS reasons
        FROM cells)"""

VALIDATION_FINDINGS_SQL = f"""
    WITH {VALIDATED_ROWS_SQL},
    failed AS (
        SELECT experiment_id, code AS check_code, count(*) AS n_found
        FROM (SELECT experiment_id, unnest(reasons) AS code FROM judged) GROUP BY ALL
        UNION ALL
        SELECT experiment_id, 'too_few_groups', count(DISTINCT user_group) AS n FROM cells GROUP BY 1 HAVING n < 2
        UNION ALL
        SELECT experiment_id, 'partner_count', count(DISTINCT partner) AS n FROM cells GROUP BY 1 HAVING n != 1
        UNION ALL
        SELECT experiment_id, 'duplicate_rows', count(*) - count(DISTINCT [{", ".join(CELL_COLUMNS)}]) AS n
        FROM cells GROUP BY 1 HAVING n > 0
        UNION ALL
        SELECT experiment_id, 'empty', 0 FROM experiment_catalog ANTI JOIN cells USING (experiment_id))
    SELECT experiment_id, check_code, IF(check_code = 'duplicate_rows', 'warning', 'error') AS severity, n_found
    FROM failed"""


def validation_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List each experiment's failed data quality checks with their severity and count.

    Returns one row per experiment and failed check; see :mod:`variantry.operators.validation` for the checks.
    Depending on the check, ``n_found`` counts the failing cells or rows, or the variants or partners found.
    """
    return validation.findings(_run_validation_checks(spark, tables_dir))


VALIDATION_VERDICTS_SQL = f"""
    WITH codes AS (
        SELECT experiment_id,
               list(check_code ORDER BY check_code) FILTER (severity = 'error') AS errors,
               list(check_code ORDER BY check_code) FILTER (severity = 'warning') AS warnings
        FROM ({VALIDATION_FINDINGS_SQL}) GROUP BY 1),
    sizes AS (SELECT experiment_id, count(*) AS n FROM experiment_rows GROUP BY 1)
    SELECT experiment_id, file_name IS NOT NULL AS in_catalog, coalesce(n, 0) AS n_rows, errors IS NULL AS is_valid,
           coalesce(errors, []) AS error_codes, coalesce(warnings, []) AS warning_codes
    FROM experiment_catalog FULL JOIN sizes USING (experiment_id) LEFT JOIN codes USING (experiment_id)"""


def validate_experiments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one validation result per experiment, with its error and warning codes.

    Includes experiments found in either the catalog or the raw rows. ``is_valid`` is true when there are no
    errors, regardless of warnings.
    """
    return validation.summarize_validation(_run_validation_checks(spark, tables_dir))


INVALID_ROWS_SQL = f"WITH {VALIDATED_ROWS_SQL} SELECT row_id, experiment_id, reasons FROM judged WHERE len(reasons) > 0"


def quarantine_bad_rows(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid rows unchanged so that their owners can fix them, and return their error codes.

    ``reasons`` contains one code per invalid cell, in column order. Experiment-level errors, such as having only
    one variant, are not attributed to any row.
    """
    with Store(spark, resolve_output_dir(spark, output_dir)).new_load() as load:
        quarantined = load.write(
            "quarantined_rows",
            validation.get_invalid_rows(read_text_rows(spark, tables_dir)),
        )
    return quarantined.select("row_id", "experiment_id", "reasons")


DUPLICATE_ROWS_SQL = f"""
    WITH {CELLS_SQL}
    SELECT min(row_id) AS first_row_id, experiment_id, max(row_id) AS last_row_id, count(*) - 1 AS n_extra
    FROM cells GROUP BY experiment_id, {", ".join(CELL_COLUMNS)} HAVING count(*) > 1"""


def duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find groups of duplicate rows within each experiment, with their first and last row IDs.

    Rows are duplicates if all seven data columns match, treating missing values as equal. ``n_extra`` is the
    number of rows that deduplication would remove.
    """
    duplicates = validation.find_duplicate_rows(
        read_text_rows(spark, tables_dir),
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("last_row_id"),
    )
    return duplicates.select("first_row_id", "experiment_id", "last_row_id", "n_extra")


PARTNER_CONFLICTS_SQL = f"""
    WITH {CELLS_SQL},
    shares AS (SELECT experiment_id, partner, count(*) AS n, count(partner) AS n_named FROM cells GROUP BY ALL)
    SELECT experiment_id, count(partner) AS n_partners,
           coalesce(list(partner ORDER BY partner) FILTER (partner IS NOT NULL), []) AS partners,
           first(partner ORDER BY n_named DESC, partner) AS main_partner,
           (sum(n) - max(n_named))::BIGINT AS n_other_rows
    FROM shares GROUP BY 1 HAVING count(partner) != 1"""


def partner_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find experiments that do not have exactly one partner.

    ``main_partner`` is the most frequent partner, and ``n_other_rows`` counts the remaining rows. A small count
    suggests a typo; a large one suggests two exports combined in one file.
    """
    return validation.find_mixed_partner_experiments(read_text_rows(spark, tables_dir))


PARSED_DATES_SQL = f"""
    WITH {CELLS_SQL}
    SELECT row_id, {_PARSE_DATE_SQL} AS obs_date,
           CASE WHEN date_text IS NULL THEN 'missing' WHEN obs_date IS NULL THEN 'bad' ELSE 'ok' END AS status,
           coalesce({_parse_date_sql("%m/%d/%Y")} != {_parse_date_sql("%d/%m/%Y")}, false) AS is_ambiguous
    FROM cells"""


def parse_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse each row's date using five supported formats, flagging unparseable and ambiguous values.

    ``status`` is 'ok', 'missing' or 'bad'. Dates with an ambiguous day and month order, such as 03/04/2025, are
    parsed month-first and flagged with ``is_ambiguous``.
    """
    return preparation.parse_row_dates(read_text_rows(spark, tables_dir))


PARSED_MONEY_SQL = f"""
    WITH {CELLS_SQL}
    SELECT row_id, {", ".join(f"{_parse_amount_sql(cell)} AS {cell}" for cell in MONEY_COLUMNS)},
           {" + ".join(f"({cell} IS NOT NULL AND {_parse_amount_sql(cell)} IS NULL)::BIGINT" for cell in MONEY_COLUMNS)}
               AS n_unreadable
    FROM cells"""


def parse_money(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse each row's three monetary amounts, accepting the decimals and signs that validation rejects.

    Dots are thousands separators and the comma is the decimal separator, so 'R$ 1.234,56' becomes 1234.56.
    Unparseable values become null and are counted in ``n_unreadable``, which excludes missing values.
    """
    return preparation.parse_row_amounts(read_text_rows(spark, tables_dir))


UNVALIDATED_SUMS_SQL = f"""
    WITH {CELLS_SQL},
    amounts AS (SELECT *, {_parse_amount_sql("commission")} AS earned, {_parse_amount_sql("cashback")} AS paid FROM cells)
    SELECT experiment_id, user_group, count(*) AS n_rows, coalesce(sum(earned), 0) AS total_commission,
           coalesce(sum(paid), 0) AS total_cashback, count(*) - count(earned + paid) AS n_incomplete
    FROM amounts WHERE user_group IS NOT NULL GROUP BY 1, 2"""


def raw_variant_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum commission and cashback per variant from the raw rows, before validation.

    Uses the same lenient parsing as :func:`parse_money` and includes invalid experiments.
    ``n_incomplete`` counts the rows where either amount is missing or unparseable.
    """
    return metrics.compute_unvalidated_sums(read_text_rows(spark, tables_dir))


COLUMN_PROFILES_SQL = " UNION ALL ".join(f"""
    SELECT experiment_id, '{cell}' AS column_name, count(*) - count({cell}) AS n_null,
           count(*) FILTER ({cell} IN {MISSING_SQL}) AS n_markers,
           count(*) FILTER ({cell} NOT IN {MISSING_SQL}) AS n_filled,
           count(DISTINCT {cell}) FILTER ({cell} NOT IN {MISSING_SQL}) AS n_distinct
    FROM experiment_rows GROUP BY 1""" for cell in CELL_COLUMNS)


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count nulls, missing-value markers, populated cells and distinct values per experiment and column.

    Returns seven rows per experiment, one per data column. Markers are placeholder strings such as 'N/A' and are
    excluded from the populated and distinct counts.
    """
    return profiling.compute_column_profiles(read_text_rows(spark, tables_dir))


def approx_distinct_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each column's approximate distinct count, per partner and overall.

    ``coverage`` gives the aggregation level, 'partner' or 'all'. ``n_filled`` is exact, and
    ``approx_distinct`` has a standard error of about 1%.
    """
    return profiling.compute_approx_profiles(read_text_rows(spark, tables_dir))


def _run_validation_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw_rows = read_text_rows(spark, tables_dir)
    check_results = validation.check_experiments(
        validation.with_cell_errors(raw_rows), read_catalog_entries(spark, tables_dir)
    )
    return validation.with_warnings(check_results, raw_rows)
