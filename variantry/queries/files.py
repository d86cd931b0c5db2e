"""Queries that inspect delivered files, the catalog and the experiment log before analysis."""

from pyspark.sql import DataFrame, SparkSession

from variantry.operators import catalog, ingestion, log_history, profiling
from variantry.queries.common import read_catalog_entries, read_text_rows
from variantry.sources.tables import read_table


def check_csv_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate that each delivered file is readable and has the required columns, and report any failure reason.

    Returns one row per delivery, with a ``status`` from :mod:`variantry.operators.ingestion`. ``n_records``
    excludes the header and blank lines, and is null for non-CSV or malformed files.
    """
    statuses = ingestion.get_file_statuses(_load_parsed_files(spark, tables_dir))
    return statuses.select("file_id", "status", "absent_columns", "n_records")


def normalize_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map the headers of readable files to canonical column names and flag duplicates within a file.

    Names are lowercased, stripped of accents and punctuation, and mapped from Portuguese to English, so
    'Comissão' becomes 'commission'. Use this to find spellings that need a new synonym.
    """
    return ingestion.extract_header_cells(_load_parsed_files(spark, tables_dir))


def profile_csv_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile each column of the files that have records: row, non-empty and distinct counts, and inferred type.

    Returns one row per header cell. ``apparent_type`` is the first of 'empty', 'integer', 'money' or 'text' that
    matches every non-empty cell. Files with invalid headers are included, since profiling helps most with those.
    """
    return profiling.compute_file_profiles(_load_parsed_files(spark, tables_dir))


DATASET_LISTING_SQL = """
    SELECT experiment_id, folder_id, file_name,
           row_number() OVER (PARTITION BY folder_id ORDER BY file_name) AS list_no,
           (SELECT count(*) FROM experiment_rows r WHERE r.experiment_id = c.experiment_id) AS n_rows
    FROM experiment_catalog c WHERE suffix(file_name, '.csv')"""


def discover_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the available datasets in each folder with their row counts, numbered as shown to users.

    Only file names ending in lowercase '.csv' are listed. ``list_no`` is the 1-based position in name order, and
    ``n_rows`` is 0 for an empty dataset.
    """
    listing = catalog.number_visible_entries(
        read_catalog_entries(spark, tables_dir).drop("added_at")
    )
    return catalog.with_row_counts(listing, read_text_rows(spark, tables_dir))


def derive_experiment_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derive each catalog entry's display name, partner and report file name, and flag report name collisions.

    'cupom_01_parceiroA.csv' yields the name 'Cupom 01 Parceiroa', the partner 'Parceiroa' and the report
    'cupom_01_parceiroa_report.md'. Names collide if they differ only in case or in spaces versus underscores.
    """
    labelled = catalog.with_collision_flag(
        catalog.with_labels(read_catalog_entries(spark, tables_dir))
    )
    return labelled.select(
        "experiment_id", "experiment_name", "partner", "report_file", "collides"
    )


LOGGED_RUNS_SQL = """
    runs AS (
        SELECT DISTINCT *, try_strptime(logged_at, '%Y-%m-%dT%H:%M:%SZ') AS moment FROM experiment_log
        WHERE experiment_name != '' AND logged_at NOT LIKE '0000%'
          AND strftime(try_strptime(logged_at, '%Y-%m-%dT%H:%M:%SZ'), '%Y-%m-%dT%H:%M:%SZ') = logged_at)"""

DECISION_CHANGES_SQL = f"""
    WITH {LOGGED_RUNS_SQL},
    linked AS (
        SELECT experiment_name, row_number() OVER history AS run_no, logged_at, decision, winning_variant,
               lag(decision) OVER history AS previous_decision, lag(winning_variant) OVER history AS previous_winner,
               date_diff('second', lag(moment) OVER history, moment) AS seconds_between
        FROM runs
        WINDOW history AS (
            PARTITION BY experiment_name ORDER BY logged_at, decision NULLS FIRST, winning_variant NULLS FIRST))
    SELECT * FROM linked
    WHERE run_no > 1
      AND (decision IS DISTINCT FROM previous_decision OR winning_variant IS DISTINCT FROM previous_winner)"""


def log_decision_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find logged runs whose decision or winner differs from the experiment's previous run.

    Returns one row per changed run, with the previous decision and winner and the ``seconds_between`` the runs.
    Log rows with a missing name or an invalid timestamp are excluded, and identical rows are deduplicated.
    """
    return log_history.find_decision_changes(
        log_history.get_valid_runs(read_table(spark, tables_dir, "experiment_log"))
    )


def _load_parsed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingestion.parse_files(read_table(spark, tables_dir, "csv_files"))
