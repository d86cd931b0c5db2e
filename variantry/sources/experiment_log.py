"""The experiment log: an append-only CSV table with ten string columns and one row per analysis."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from variantry.functions.text import lookup_label
from variantry.operators.reporting import wording
from variantry.sources.store import Load, Store
from variantry.sources.tables import SCHEMAS

LOG_TABLE = "experiment_log"
LOG_COLUMNS = tuple(column.split()[0] for column in SCHEMAS[LOG_TABLE].split(","))

# The log's label for each recommendation.
DECISION_LABELS = {
    "scale_treatment": "Scale winner",
    "keep_control": "Keep current experiment",
    "collect_more_data": "Collect more data",
    "inconclusive": "Inconclusive",
}

# Escape quotes by doubling them, as spreadsheets expect, and leave all other characters unchanged.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def format_log_time(run_time: str | None = None) -> str:
    """Return ``run_time`` if provided, otherwise the current UTC time as yyyy-MM-ddTHH:mm:ssZ."""
    return run_time or datetime.now(UTC).isoformat(timespec="seconds").replace(
        "+00:00", "Z"
    )


def build_log_rows(outcomes: DataFrame, run_time: str | None = None) -> DataFrame:
    """Build one log row for each of the labelled ``outcomes`` that has a recommendation."""
    columns = {
        "report_file_path": F.col("report_file"),
        "period_text": F.format_string(wording.PERIOD_FORMAT, "period_days"),
        "n_variants": F.col("n_variants").cast("string"),
        "statistical_significance": F.expr("IF(significant, 'Yes', 'No')"),
        "decision": lookup_label("recommendation", DECISION_LABELS),
        "description": F.col("narrative"),
        "logged_at": F.lit(format_log_time(run_time)),
    }
    return (
        outcomes.filter("recommendation IS NOT NULL")
        .withColumns(columns)
        .select(*LOG_COLUMNS)
    )


def append_to_log(load: Load, df: DataFrame) -> None:
    """Append ``df`` to the log as new CSV files, each with a header. Existing files are never opened."""
    df.select(*LOG_COLUMNS).write.options(**_CSV_OPTIONS).csv(load.path(LOG_TABLE))


def read_log(store: Store) -> DataFrame:
    """Read all log rows exactly as written, with a ``load`` column identifying each row's load."""
    reader = store.spark.read.format("csv").schema(SCHEMAS[LOG_TABLE])
    # Nulls are written as empty fields and empty strings as "". With no null marker, quoting alone distinguishes them.
    return store.read(
        LOG_TABLE, reader.options(**_CSV_OPTIONS, multiLine=True, nullValue=None)
    )
