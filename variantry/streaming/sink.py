"""Write a stream to an output folder with exactly-once semantics."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from variantry.scaling.hot_keys import SHUFFLE_PARTITIONS, task_count
from variantry.sources.store import Load, Store, TableKeys

# Session config key: number of micro-batches between compactions of the tables that a stream reads repeatedly.
COMPACT_EVERY = "spark.variantry.compactEveryBatches"

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"


def start_stream(
    stream_df: DataFrame,
    store: Store,
    write_batch: Callable[[Load, DataFrame], object],
    tables_to_compact: TableKeys,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that uses ``write_batch`` to write each micro-batch to ``store`` as a single load.

    On restart, Spark replays any batch that was in progress. If its load was committed, the batch is skipped;
    otherwise none of its output was ever visible, so no row is lost or duplicated. The checkpoint is stored
    alongside the tables, so each stream needs its own output folder. ``tables_to_compact`` are compacted
    periodically so that reads do not slow down with every batch.

    If ``every`` is set to a trigger interval (e.g. '1 minute'), the query runs until it is stopped. Otherwise,
    it processes all available data and terminates.
    """
    compaction_interval = int(store.spark.conf.get(COMPACT_EVERY, "30"))

    def write_batch_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch{batch_id}"
        if store.has_load(label):
            # Force evaluation: stateful operators commit their state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.new_load(label) as load:
            write_batch(load, batch_df)
        if (batch_id + 1) % compaction_interval == 0:
            store.compact(tables_to_compact)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        write_batch_idempotently
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _use_state_store_defaults(store.spark):
        return writer.option("checkpointLocation", f"{store.folder}/checkpoint").start()


def start_upserts(
    aggregates_df: DataFrame,
    store: Store,
    table: str,
    keys: Sequence[str],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts the changed rows of a streaming aggregation into ``table``."""
    return start_stream(
        aggregates_df,
        store,
        lambda load, batch_df: load.write(table, batch_df),
        {table: keys},
        every,
    )


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs while a query starts. The query keeps its own copy.

    These streams have no watermark, so state is never evicted and is kept on disk in RocksDB rather than on the heap.
    """
    defaults = {
        SHUFFLE_PARTITIONS: str(task_count(spark)),
        f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
    }
    applied_defaults = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in applied_defaults.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in applied_defaults:
            spark.conf.unset(key)
