"""Batch size limits that bound Python worker memory regardless of partition size.

Spark sends Python up to 10,000 rows per batch. That works for narrow rows, but not for rows that contain or
generate an entire file. Workers are reused and rarely release memory, so each retains its peak memory footprint.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

# A worker keeps the previous batch in memory while it receives the next.
BATCH_BYTES = 512 << 10
SLICE_ROWS = 100

_MAX_BYTES_PER_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch"


def iter_slices(
    batches: Iterable[pa.Array | pa.RecordBatch],
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Yield zero-copy slices of at most ``SLICE_ROWS`` rows, preserving row order."""
    for batch in batches:
        for start in range(0, len(batch), SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to about ``BATCH_BYTES`` for actions in this block, unless the session sets a limit.

    The limit is a thread-local property, so it does not affect the session config or concurrent actions.
    """
    sc = spark.sparkContext
    previous_limit = sc.getLocalProperty(_MAX_BYTES_PER_BATCH)
    sc.setLocalProperty(_MAX_BYTES_PER_BATCH, str(BATCH_BYTES))
    try:
        yield
    finally:
        sc.setLocalProperty(_MAX_BYTES_PER_BATCH, previous_limit)
