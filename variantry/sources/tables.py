"""Input table schemas and readers. Each table is stored in a shared directory as ``<table_name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # One row per delivery of an experiment file, including its full text.
    "csv_files": "file_id bigint, folder_id bigint, file_name string, modified_at timestamp, file_text string",
    # One row per cataloged file in an input folder.
    "experiment_catalog": "experiment_id bigint, folder_id bigint, file_name string, added_at timestamp",
    # One row per line of a cataloged file, with fields as raw strings.
    "experiment_rows": (
        "row_id bigint, experiment_id bigint, date_text string, user_group string, partner string, "
        "buyers string, commission string, cashback string, total_sales string, received_at timestamp"
    ),
    # One row per typed, unvalidated observation from the warehouse feed.
    "variant_days": (
        "experiment_id bigint, obs_date date, user_group string, partner string, "
        "buyers bigint, commission bigint, cashback bigint, total_sales bigint, received_at timestamp"
    ),
    # One row per analysis request.
    "analysis_requests": (
        "request_id bigint, folder_id bigint, requested_at timestamp, "
        "dataset_path string, experiment_name string, partner string"
    ),
    # One row per past analysis in the tracking sheet.
    "experiment_log": (
        "experiment_name string, report_file_path string, partner string, period_text string, "
        "n_variants string, winning_variant string, statistical_significance string, decision string, "
        "description string, logged_at string"
    ),
    # One row per message in a session with the analysis assistant.
    "chat_messages": (
        "message_id bigint, session_id bigint, folder_id bigint, sent_at timestamp, speaker string, body string"
    ),
    # One row per free-form user message to the assistant. These sessions have no replies.
    "freeform_messages": "message_id bigint, session_id bigint, folder_id bigint, sent_at timestamp, body string",
}


def read_table(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    """Read ``table_name`` from ``tables_dir`` using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{tables_dir}/{table_name}.parquet"
    )


def read_feed(
    spark: SparkSession,
    feed_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files under ``feed_dir`` as a stream, using the schema of ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(feed_dir)
