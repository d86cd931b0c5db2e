"""Table readers and SQL fragments shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from variantry.operators.statistics.samples import Histogram, Samples
from variantry.scaling.scratch import new_scratch_path
from variantry.sources.tables import read_table

# DuckDB regex character class that matches Unicode whitespace.
SPACE_SQL = r"[\t-\r\x{85}\p{Z}]"

MISSING_SQL = """(
    '', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>',
    '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"""
MONEY_COLUMNS = ("commission", "cashback", "total_sales")
CELL_COLUMNS = ("date_text", "user_group", "partner", "buyers", *MONEY_COLUMNS)

CELLS_SQL = f"""
    cells AS (
        SELECT row_id, experiment_id, received_at,
               {", ".join(f"CASE WHEN {column} NOT IN {MISSING_SQL} THEN {column} END AS {column}" for column in CELL_COLUMNS)}
        FROM experiment_rows)"""

SAMPLES_SQL = """
    samples AS (
        SELECT *, commission - cashback AS net FROM variant_days
        WHERE user_group IS NOT NULL AND commission - cashback IS NOT NULL),
    variants AS (
        SELECT experiment_id, user_group, count(*) AS n, sum(net)::DOUBLE AS total,
               sum(net)::DOUBLE / count(*) AS mean, var_samp(net) AS variance, min(net) AS low, max(net) AS high
        FROM samples GROUP BY ALL)"""


def observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the typed observations from the warehouse feed."""
    return read_table(spark, tables_dir, "variant_days")


def load_revenue_samples(spark: SparkSession, tables_dir: str) -> Samples:
    """Load each variant's per-row net revenue (commission minus cashback). Duplicate rows are kept."""
    return Samples(observations(spark, tables_dir))


def load_revenue_histogram(spark: SparkSession, tables_dir: str) -> Histogram:
    """Compute the value counts of :func:`load_revenue_samples` in a single scan of the feed."""
    return load_revenue_samples(spark, tables_dir).histogram()


def read_text_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the raw rows of the cataloged files, with cell values as unparsed strings."""
    return read_table(spark, tables_dir, "experiment_rows")


def read_catalog_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the catalog of files in the input folders."""
    return read_table(spark, tables_dir, "experiment_catalog")


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new shared scratch path."""
    return output_dir or new_scratch_path(spark, "output")
