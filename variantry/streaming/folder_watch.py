"""Analyze experiment files as they arrive in a folder.

Spark's file source processes each path once and skips empty files, so it would miss a file that is overwritten
in place. The watcher therefore runs in two stages: :func:`enqueue_new_deliveries` appends new deliveries to an
inbox table, and :func:`track_deliveries` streams that table and reads the files it references.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from variantry.operators.ingestion import DELIVERY_KEY
from variantry.plans import publishing
from variantry.plans.folder_jobs import (
    DeliveryAnalysis,
    get_latest_deliveries,
    parse_and_materialize,
)
from variantry.scaling.scratch import materialize, scratch_scope
from variantry.settings import DEFAULT_SETTINGS, AnalysisSettings
from variantry.sources import hadoop_paths, listed_files
from variantry.sources.csv_folders import (
    DELIVERY_SCHEMA,
    DELIVERY_VERSION,
    list_deliveries,
)
from variantry.sources.store import Load, Store
from variantry.streaming.sink import start_stream

_RESULT_COLUMNS = (
    "file_id",
    *DELIVERY_KEY,
    "status",
    "recommendation",
    "winning_variant",
    "confidence",
)


def watch_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: AnalysisSettings = DEFAULT_SETTINGS,
    every_seconds: int | None = None,
) -> None:
    """Analyze only the files added or replaced under ``input_dir`` since the last run.

    If ``every_seconds`` is set, keep polling at that interval until the stream is stopped or fails.
    """
    store = Store(spark, output_dir)
    enqueue_new_deliveries(input_dir, store)
    query = track_deliveries(
        store, settings, f"{every_seconds} seconds" if every_seconds else None
    )
    try:
        while every_seconds and not query.awaitTermination(every_seconds):
            enqueue_new_deliveries(input_dir, store)
        query.awaitTermination()
    finally:
        query.stop()


def enqueue_new_deliveries(input_dir: str, store: Store) -> None:
    """Append the deliveries under ``input_dir`` to the inbox, skipping those already enqueued."""
    spark = store.spark
    inbox_path = _inbox_path(store)
    with scratch_scope(spark):
        deliveries_df = list_deliveries(spark, input_dir)
        if hadoop_paths.exists(spark, inbox_path):
            enqueued_df = spark.read.schema(DELIVERY_SCHEMA).parquet(
                hadoop_paths.escape_glob(inbox_path)
            )
            deliveries_df = materialize(
                deliveries_df.join(enqueued_df, list(DELIVERY_VERSION), "anti"),
                "arrivals",
            )
            if deliveries_df.isEmpty():
                return
        deliveries_df.write.mode("append").parquet(inbox_path)


def track_deliveries(
    store: Store,
    settings: AnalysisSettings = DEFAULT_SETTINGS,
    every: str | None = None,
) -> StreamingQuery:
    """Analyze and log each enqueued delivery once, and maintain the latest successful result per file name.

    A successful result and its report are never replaced by a late-arriving older version or an invalid newer one.
    A file that has changed since it was enqueued is skipped without being recorded, and the next poll re-enqueues it.
    """

    def analyze_batch(load: Load, batch_df: DataFrame) -> None:
        latest_df = batch_df.groupBy("file_id").agg(
            F.max_by(F.struct("*"), F.struct(*DELIVERY_VERSION)).alias("notice")
        )
        parsed_df = parse_and_materialize(
            materialize(
                store.unseen(latest_df.select("notice.*"), "arrivals", ["file_id"]),
                "arrivals",
            )
        )
        analysis = DeliveryAnalysis(
            parsed_df.filter(F.col("status") != listed_files.CHANGED), settings
        )
        load.write("arrivals", analysis.entries.select(batch_df.columns))
        outcomes_df = analysis.record(load)

        analyzed_df = outcomes_df.filter("status = 'analyzed'").select(
            *_RESULT_COLUMNS, *publishing.REPORT_KEY, "modified_at"
        )
        candidates_df = store.with_history(
            analyzed_df, "current_results", publishing.REPORT_KEY
        )
        current_df = load.write("current_results", get_latest_deliveries(candidates_df))
        deduplicated_df = publishing.deduplicate_report_entries(
            current_df.withColumnRenamed("modified_at", "added_at"), "file_id"
        )
        report_entries_df = analysis.entries.join(deduplicated_df, "file_id", "semi")
        publishing.publish(
            store, load, analysis, outcomes_df, report_entries_df, run_time=None
        )

    inbox_df = store.spark.readStream.schema(DELIVERY_SCHEMA).parquet(
        hadoop_paths.escape_glob(_inbox_path(store))
    )
    return start_stream(
        inbox_df,
        store,
        analyze_batch,
        {"arrivals": None, "current_results": DELIVERY_KEY},
        every,
    )


def read_delivery_results(store: Store) -> DataFrame:
    """Return the outcome of every processed delivery. ``is_current`` flags the current result for each file name."""
    current_df = store.current("current_results", DELIVERY_KEY).selectExpr(
        "file_id", "true AS is_current"
    )
    outcomes_df = store.read("file_outcomes").select(*_RESULT_COLUMNS)
    return outcomes_df.join(current_df, "file_id", "left").fillna({"is_current": False})


def _inbox_path(store: Store) -> str:
    return f"{store.folder}/inbox"
