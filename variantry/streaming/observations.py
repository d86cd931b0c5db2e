"""Streaming queries over the typed observation feed. Rows may arrive out of order and arbitrarily late."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from variantry.operators.decisions import decide
from variantry.operators.metrics import VARIANT_KEY, metric_aggregates
from variantry.operators.statistics.inference import Inference
from variantry.operators.statistics.samples import NET_REVENUE, Histogram
from variantry.scaling.scratch import materialize
from variantry.settings import DEFAULT_SETTINGS, AnalysisSettings
from variantry.sources.store import Load, Store
from variantry.streaming.sink import start_stream, start_upserts

_WEEK_KEYS = (*VARIANT_KEY, "week_start")


def track_metrics(
    feed: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Incrementally update each variant's key metrics. State and output hold one row per variant."""
    metrics_df = (
        feed.filter("user_group IS NOT NULL")
        .groupBy(*VARIANT_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            *metric_aggregates(
                "experiment_days",
                "total_buyers",
                "total_sales",
                "total_net_revenue",
                "avg_daily_net_revenue",
                "std_net_revenue",
            ),
        )
    )
    return start_upserts(metrics_df, store, "live_metrics", VARIANT_KEY, every)


def read_current_metrics(store: Store) -> DataFrame:
    """Read the current variant metrics maintained by :func:`track_metrics`."""
    return store.current("live_metrics", VARIANT_KEY)


def track_weeks(
    feed: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Incrementally update weekly totals per variant. Duplicates count once, and late rows update their week.

    There is deliberately no watermark, since a duplicate may arrive any length of time after the original. The state
    store holds a 16-byte digest of each observation.
    """
    valid_df = feed.dropna(subset=["user_group", "obs_date"]).drop("received_at")
    digest = F.unhex(F.md5(F.to_json(F.struct("*"))))
    locally_deduplicated_df = valid_df.mapInArrow(_deduplicate_locally, valid_df.schema)
    deduplicated_df = locally_deduplicated_df.withColumn(
        "digest", digest
    ).dropDuplicates(["digest"])
    weekly_totals_df = deduplicated_df.groupBy(
        *VARIANT_KEY, F.trunc("obs_date", "week").alias("week_start")
    ).agg(
        F.count("*").alias("n_observations"),
        *metric_aggregates("total_buyers", "total_net_revenue"),
    )
    return start_upserts(weekly_totals_df, store, "weekly_totals", _WEEK_KEYS, every)


def read_weekly_metrics(store: Store) -> DataFrame:
    """Read the current weekly totals maintained by :func:`track_weeks`."""
    return store.current("weekly_totals", _WEEK_KEYS)


def track_decisions(
    feed: DataFrame,
    store: Store,
    settings: AnalysisSettings = DEFAULT_SETTINGS,
    every: str | None = None,
) -> StreamingQuery:
    """Recompute decisions only for experiments that receive new rows, using their full history.

    Ranks cannot be updated from summary statistics, so each batch writes a histogram of its values, and these are
    merged per experiment to compute the decision. Histograms are stored in a table rather than in streaming state,
    where a large experiment would be processed by a single task. Raw observations are not retained.
    """

    def update_decisions(load: Load, batch_df: DataFrame) -> None:
        batch_counts_df = load.write("value_counts", _merge_counts(batch_df))
        counts_df = materialize(
            _merge_counts(
                store.with_history(batch_counts_df, "value_counts", ["experiment_id"])
            ),
            "counts",
        )
        decisions_df = decide(Inference(Histogram(counts_df.dropna()), settings))
        row_counts_df = counts_df.groupBy("experiment_id").agg(
            F.sum("n_rows").alias("n_rows")
        )
        load.write(
            "live_decisions",
            row_counts_df.join(decisions_df, "experiment_id", "left").selectExpr(
                "experiment_id",
                "n_rows",
                "IF(recommendation IS NULL, 'waiting', 'decided') AS status",
                "test_method",
                "significant",
                "recommendation",
                "winning_variant",
                "confidence",
            ),
        )

    values_df = feed.selectExpr(*VARIANT_KEY, f"{NET_REVENUE} AS value", "1L AS n_rows")
    tables_to_compact = {
        "value_counts": _merge_counts,
        "live_decisions": ["experiment_id"],
    }
    return start_stream(values_df, store, update_decisions, tables_to_compact, every)


def current_decisions(store: Store) -> DataFrame:
    """Read the current experiment decisions maintained by :func:`track_decisions`."""
    return store.current("live_decisions", ["experiment_id"])


def _merge_counts(counts: DataFrame) -> DataFrame:
    merged_df = counts.groupBy(*VARIANT_KEY, "value").agg(
        F.sum("n_rows").alias("n_rows")
    )
    return merged_df.sortWithinPartitions("experiment_id")


def _deduplicate_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle to reduce skew.

    Streaming ``dropDuplicates`` shuffles every row, so all copies of a heavily duplicated row would go to one task.
    """
    for batch in batches:
        distinct = (
            pa.Table.from_batches([batch])
            .group_by(batch.column_names, use_threads=False)
            .aggregate([])
        )
        yield from distinct.to_batches()
