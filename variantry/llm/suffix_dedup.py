"""Exact substring deduplication: remove all long repeated byte strings using a sparse suffix array.

Sorting all suffixes would shuffle hundreds of times the corpus size, so only those at *anchors* are sorted:

1. Each window of ``min_bytes`` is anchored at its minimizer, the position with the smallest hash. Identical
   windows select the same anchor, and neighbouring windows usually do too.
2. Suffixes are bucketed by a hash of their prefix. Singleton buckets cannot contain duplicates and are dropped.
   The remaining suffixes are shuffled with the bytes their windows cover on both sides of the anchor.
3. Each bucket is deep-shallow sorted, forwards and backwards from the anchor. A window starting ``d`` bytes
   before its anchor is a duplicate if another suffix matches ``d`` bytes backwards and the rest forwards.
4. Oversized buckets are salted into shards (the ``share`` column). Each shard emits one copy of each of its
   windows, keyed by a hash of a longer part of the window. These are sorted again until no bucket needs splitting.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from variantry.llm.buffers import (
    ODD_MULTIPLIER,
    SLICE_BYTES,
    to_binary_array,
    lengths_to_offsets,
    to_byte_buffer,
    hash_spans,
    split_batches,
)
from variantry.llm.rows import KEY_TYPE, enrich_rows, utf8_bytes, let, row_key
from variantry.llm.spans import complement_spans, merge_spans, spans_or_empty
from variantry.llm.suffix_sort import (
    WORD_BYTES,
    common_prefix_lengths,
    deep_shallow_sort,
)
from variantry.scaling.hot_keys import task_count
from variantry.scaling.scratch import materialize

# ``before`` holds the bytes preceding the anchor in reverse order; ``after`` holds the bytes from the anchor onwards.
_SUFFIX_SCHEMA = f"key {KEY_TYPE}, anchor int, bucket long, before binary, after binary"
_SUFFIXES_PER_BATCH = 16_384
# Fan-out: the number of keys that one suffix's windows are distributed across each time a bucket is split.
_REFINEMENT = 12
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class _WindowParams:
    """The window size and the lengths derived from it."""

    window: int

    @property
    def head(self) -> int:
        """Length of the prefix hashed into the bucket key. It starts at the anchor and lies in all of its windows."""
        return max(self.window // 3, WORD_BYTES)

    @property
    def n_offsets(self) -> int:
        """Number of possible anchor offsets within a window."""
        return self.window - self.head + 1

    @property
    def padded(self) -> int:
        """Width of the sort matrices: the window size rounded up to a multiple of ``WORD_BYTES``."""
        return math.ceil(self.window / WORD_BYTES) * WORD_BYTES


def remove_repeated_bytes(
    docs_df: DataFrame, min_bytes: int = 200, max_bucket: int = 20_000
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs more than once, within or across documents.

    Texts are compared as UTF-8 bytes. Matches may overlap but never cross document boundaries. All occurrences are
    removed, including the first, and duplicate rows count as occurrences. Null and short texts are left intact.
    Adds ``removed_spans`` (the merged removed ranges) and ``kept_bytes`` (the remaining content, stored as binary
    because a span may end inside a multi-byte character).

    ``max_bucket`` roughly caps the suffixes a task sorts per bucket. It bounds memory without affecting results.
    """
    if min_bytes < WORD_BYTES or max_bucket < 4:
        raise ValueError(
            f"A repeat needs at least {WORD_BYTES} bytes, and a bucket room for 4 suffixes."
        )
    spans_df = _find_repeated_spans(
        docs_df.select("doc_id", "text"), _WindowParams(min_bytes), max_bucket
    )
    return enrich_rows(
        docs_df,
        merge_spans(spans_df),
        lambda matched: {
            "removed_spans": spans_or_empty(matched["spans"]),
            "kept_bytes": let(
                utf8_bytes(),
                lambda data: _remove_byte_spans(data, spans_or_empty(matched["spans"])),
            ),
        },
    )


def _find_repeated_spans(
    docs_df: DataFrame, geometry: _WindowParams, max_bucket: int
) -> DataFrame:
    """Return possibly overlapping spans (``key``, ``start``, ``end``) covering exactly the duplicate windows."""
    n_tasks = task_count(docs_df.sparkSession)
    n_shards = F.ceil(F.count("*") / max_bucket).cast("int").alias("n_shares")
    suffixes_df = _find_candidate_suffixes(docs_df, geometry, n_shards)
    stride = geometry.n_offsets
    span_dfs = []
    while True:
        stride = math.ceil(stride / _REFINEMENT)
        salted_df = suffixes_df.withColumn(
            "share",
            F.pmod(F.xxhash64("key", "anchor", F.lit(len(span_dfs))), "n_shares"),
        )
        sorted_df = salted_df.repartition(
            n_tasks, "bucket", "share"
        ).sortWithinPartitions("bucket", "share")
        sort_fn = partial(_sort_buckets, geometry=geometry, stride=stride)
        result_df = _materialize_and_clean_shuffle(
            sorted_df.mapInArrow(sort_fn, f"{_SUFFIX_SCHEMA}, start int, end int"),
            "repeats",
        )
        span_dfs.append(
            result_df.filter("start IS NOT NULL").select("key", "start", "end")
        )
        pending_df = result_df.filter("start IS NULL").drop("start", "end")
        if pending_df.isEmpty():
            return reduce(DataFrame.union, span_dfs)
        suffixes_df = pending_df.join(
            _find_candidate_buckets(pending_df, n_shards), "bucket"
        )


def _find_candidate_buckets(suffixes_df: DataFrame, n_shards: Column) -> DataFrame:
    """Return buckets with at least two suffixes, materialized so that AQE can split a skewed join."""
    sizes_df = suffixes_df.groupBy("bucket").agg(n_shards, F.count("*").alias("size"))
    return _materialize_and_clean_shuffle(
        sizes_df.filter("size > 1").drop("size"), "buckets"
    )


def _find_candidate_suffixes(
    docs_df: DataFrame, geometry: _WindowParams, n_shards: Column
) -> DataFrame:
    """Return the anchored suffixes in non-singleton buckets, each with its bucket's shard count."""
    texts_df = docs_df.select(row_key(), utf8_bytes().alias("text"))
    raw_anchors_df = texts_df.mapInArrow(
        partial(_list_anchors, geometry=geometry),
        f"key {KEY_TYPE}, anchor int, bucket long",
    )
    anchors_df = _materialize_and_clean_shuffle(raw_anchors_df, "anchors")
    candidates_df = (
        anchors_df.join(_find_candidate_buckets(anchors_df, n_shards), "bucket")
        .groupBy("key")
        .agg(F.collect_set(F.struct("anchor", "n_shares")).alias("anchors"))
    )
    extract_fn = partial(_extract_suffixes, geometry=geometry)
    return texts_df.join(
        _materialize_and_clean_shuffle(candidates_df, "wanted"), "key"
    ).mapInArrow(extract_fn, f"{_SUFFIX_SCHEMA}, n_shares int")


def _materialize_and_clean_shuffle(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` with eager shuffle file cleanup so that disk usage does not accumulate across phases."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _iter_anchor_blocks(
    data: np.ndarray, bounds: np.ndarray, geometry: _WindowParams
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield anchors in blocks, as arrays of text index, position in ``data``, bucket, and first and last window start."""
    window = geometry.window
    n_windows = len(data) - geometry.window + 1
    start = 0
    while start < n_windows:
        end = min(start + SLICE_BYTES + window, n_windows)
        block = data[start : end + window - 1]
        minimizers = _find_minimizer_positions(block, geometry.n_offsets)[: end - start]
        run_bounds = np.append(
            np.flatnonzero(np.diff(minimizers, prepend=-1)), len(minimizers)
        )
        # Defer the last anchor to the next block, since its windows may extend past the end of this one.
        run_bounds = run_bounds if end == n_windows else run_bounds[:-1]
        positions = start + minimizers[run_bounds[:-1]]
        text_indices = np.searchsorted(bounds, positions, side="right") - 1
        first_starts = np.maximum(start + run_bounds[:-1], bounds[text_indices])
        last_starts = np.minimum(
            start + run_bounds[1:] - 1, bounds[text_indices + 1] - window
        )
        buckets = hash_spans(
            block, positions - start, positions - start + geometry.head
        ).view(np.int64)
        yield tuple(
            column[first_starts <= last_starts]
            for column in (text_indices, positions, buckets, first_starts, last_starts)
        )
        start += int(run_bounds[-1])


def _find_minimizer_positions(data: np.ndarray, n_offsets: int) -> np.ndarray:
    """For each range of ``n_offsets`` positions, return the leftmost position whose 8-byte hash is smallest."""
    words = np.ndarray(len(data) - WORD_BYTES + 1, "<u8", data, strides=(1,))
    rolling_min = (words * ODD_MULTIPLIER >> 32 << 32) | np.arange(
        len(words), dtype=np.uint64
    )
    width = 1
    while width < n_offsets:
        step = min(width, n_offsets - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    return (rolling_min & 0xFFFFFFFF).view(np.int64)


def _list_anchors(
    batches: Iterator[pa.RecordBatch], geometry: _WindowParams
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        data, bounds = to_byte_buffer(batch["text"])
        for (
            text_indices,
            positions,
            buckets,
            first_starts,
            last_starts,
        ) in _iter_anchor_blocks(data, bounds, geometry):
            anchors = (positions - bounds[text_indices]).astype(np.int32)
            anchor_batch = pa.record_batch(
                {
                    "key": batch["key"].take(text_indices),
                    "anchor": anchors,
                    "bucket": buckets,
                }
            )
            signatures = np.array(
                [
                    text_indices,
                    buckets,
                    positions - first_starts,
                    last_starts - first_starts,
                ]
            )
            yield anchor_batch.filter(
                ~_is_redundant(
                    data, signatures, first_starts, last_starts, geometry.window
                )
            )


def _is_redundant(
    data: np.ndarray,
    signatures: np.ndarray,
    first_starts: np.ndarray,
    last_starts: np.ndarray,
    window: int,
) -> np.ndarray:
    """Flag redundant anchors in periodic text, where every period has an anchor with identical windows.

    Each run of such anchors keeps its first and last, plus enough others for their windows to cover the run.
    Adjacent anchors can belong to the same run only if their columns in ``signatures`` match.
    """
    windows = sliding_window_view(data, window)
    pairs = np.flatnonzero(~np.diff(signatures).any(axis=0))
    for starts in (first_starts, last_starts):
        pairs = pairs[
            (windows[starts[pairs]] == windows[starts[pairs + 1]]).all(axis=1)
        ]
    equals_previous = np.zeros(len(first_starts) + 1, bool)
    equals_previous[pairs + 1] = True
    return (
        equals_previous[:-1]
        & equals_previous[1:]
        & (np.diff(first_starts // (window // 2), prepend=-1) == 0)
    )


def _extract_suffixes(
    batches: Iterator[pa.RecordBatch], geometry: _WindowParams
) -> Iterator[pa.RecordBatch]:
    """Yield the suffixes at each text's ``anchors``, truncated to the bytes their windows cover."""
    for batch in split_batches(batches):
        data, bounds = to_byte_buffer(batch["text"])
        candidates = batch["anchors"].flatten()
        text_starts = np.repeat(
            bounds[:-1], pc.list_value_length(batch["anchors"]).to_numpy()
        )
        shard_counts = np.zeros(len(data), np.int32)
        shard_counts[text_starts + candidates.field("anchor").to_numpy()] = (
            candidates.field("n_shares").to_numpy()
        )
        padded_windows = sliding_window_view(
            np.pad(data, geometry.window), geometry.window
        )
        for block in _iter_anchor_blocks(data, bounds, geometry):
            is_candidate = shard_counts[block[1]] > 0
            text_indices, positions, buckets, first_starts, last_starts = (
                column[is_candidate] for column in block
            )
            yield pa.record_batch(
                {
                    "key": batch["key"].take(text_indices),
                    "anchor": (positions - bounds[text_indices]).astype(np.int32),
                    "bucket": buckets,
                    "before": _from_padded_matrix(
                        padded_windows[positions, ::-1], positions - first_starts
                    ),
                    "after": _from_padded_matrix(
                        padded_windows[positions + geometry.window],
                        last_starts + geometry.window - positions,
                    ),
                    "n_shares": shard_counts[positions],
                }
            )


def _sort_buckets(
    batches: Iterator[pa.RecordBatch], geometry: _WindowParams, stride: int
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate spans, plus re-keyed suffixes from split buckets (null ``start`` and ``end``) for the next pass."""
    for batch, bounds in _rebatch_by_bucket(batches):
        (before, n_before), (after, n_after) = (
            _to_padded_matrix(batch[side], geometry.padded)
            for side in ("before", "after")
        )
        offsets = np.arange(geometry.n_offsets)[:, None]
        has_window = (offsets >= geometry.window - n_after) & (offsets <= n_before)
        is_repeated, is_later_copy = _find_duplicate_windows(
            before, after, bounds, has_window, geometry
        )

        rows, min_offsets, max_offsets = _find_flagged_ranges(is_repeated)
        anchors = batch["anchor"].to_numpy()[rows]
        yield _build_result_batch(
            batch,
            rows,
            start=anchors - max_offsets,
            end=anchors - min_offsets + geometry.window,
        )

        needs_next_pass = (
            has_window & ~is_later_copy & (batch["n_shares"].to_numpy() > 1)
        )
        for low in range(0, geometry.n_offsets, stride):
            rows, min_offsets, max_offsets = _find_flagged_ranges(
                needs_next_pass[low : low + stride]
            )
            # Hash only the bytes covered by every window at these offsets, so identical windows get the same bucket.
            high = min(low + stride, geometry.n_offsets) - 1
            key_bytes = np.hstack(
                [before[rows, :low], after[rows, : geometry.window - high]]
            )
            key_bounds = np.arange(len(rows) + 1) * key_bytes.shape[1]
            yield _build_result_batch(
                batch,
                rows,
                bucket=hash_spans(
                    key_bytes.ravel(), key_bounds[:-1], key_bounds[1:]
                ).view(np.int64)
                ^ low,
                before=_from_padded_matrix(before[rows], low + max_offsets),
                after=_from_padded_matrix(
                    after[rows], geometry.window - low - min_offsets
                ),
            )


def _find_duplicate_windows(
    before: np.ndarray,
    after: np.ndarray,
    bounds: np.ndarray,
    has_window: np.ndarray,
    geometry: _WindowParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return two (offset, suffix) masks: all duplicate windows in a bucket, and those after the first occurrence."""
    ranks_before, lcp_before = _compute_ranks_and_lcp(before, bounds, 4 * WORD_BYTES)
    ranks_after, lcp_after = _compute_ranks_and_lcp(
        after, bounds, geometry.head + 4 * WORD_BYTES
    )
    is_repeated = np.zeros_like(has_window)
    is_later_copy = np.zeros_like(has_window)
    for offset in range(geometry.n_offsets):
        rows = np.flatnonzero(has_window[offset])
        # Suffixes with a common prefix form a contiguous run in the suffix array. Identical windows share both runs.
        runs_before = np.cumsum(lcp_before < offset)[ranks_before[rows]]
        runs_after = np.cumsum(lcp_after < geometry.window - offset)[ranks_after[rows]]
        run_keys = runs_before << 32 | runs_after
        order = np.argsort(run_keys, kind="stable")
        ties = np.flatnonzero(np.diff(run_keys[order]) == 0)
        is_repeated[offset, rows[order[ties]]] = is_later_copy[
            offset, rows[order[ties + 1]]
        ] = True
    return is_repeated | is_later_copy, is_later_copy


def _compute_ranks_and_lcp(
    suffixes: np.ndarray, bounds: np.ndarray, shallow_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's rank and the longest common prefix (LCP) array in rank order, with -1 at bucket starts."""
    order = deep_shallow_sort(suffixes, bounds, shallow_bytes)
    lcp = common_prefix_lengths(suffixes[order])
    lcp[bounds[:-1]] = -1
    return np.argsort(order), lcp


def _rebatch_by_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted ``batches`` so that no bucket shard is split, and yield each batch with its shard boundaries."""
    buffered = []
    for batch in batches:
        for start in range(0, len(batch), _SUFFIXES_PER_BATCH):
            rows = pa.concat_batches(
                [*buffered, batch.slice(start, _SUFFIXES_PER_BATCH)]
            )
            changes = np.diff(rows["bucket"].to_numpy()) | np.diff(
                rows["share"].to_numpy()
            )
            bounds = np.append(0, np.flatnonzero(changes) + 1)
            if len(bounds) > 1:
                yield rows[: bounds[-1]], bounds
            buffered = [rows[bounds[-1] :]]
    for rows in buffered:
        yield rows, np.array([0, len(rows)])


def _to_padded_matrix(strings: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return ``strings`` as the rows of a zero-padded byte matrix, along with their lengths."""
    data, bounds = to_byte_buffer(strings)
    lengths = np.diff(bounds)
    matrix = np.zeros((len(strings), width), np.uint8)
    matrix[np.arange(width) < lengths[:, None]] = data
    return matrix, lengths


def _from_padded_matrix(matrix: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Convert a padded byte matrix to a binary array. Inverse of :func:`_to_padded_matrix`."""
    return to_binary_array(
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]],
        lengths_to_offsets(lengths),
    )


def _find_flagged_ranges(
    flags: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of columns with any flag set, and the first and last flagged row of each."""
    columns = np.flatnonzero(flags.any(axis=0))
    return (
        columns,
        flags[:, columns].argmax(axis=0),
        len(flags) - 1 - flags[::-1, columns].argmax(axis=0),
    )


def _build_result_batch(
    batch: pa.RecordBatch, rows: np.ndarray, **values: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Build a batch from the key and anchor of the selected ``rows`` plus ``values``. Other columns are null."""
    types = {
        "bucket": pa.int64(),
        "before": pa.binary(),
        "after": pa.binary(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
    return pa.record_batch(
        {name: batch[name].take(rows) for name in ("key", "anchor")}
        | {
            name: (
                pa.array(values[name], dtype)
                if name in values
                else pa.nulls(len(rows), dtype)
            )
            for name, dtype in types.items()
        }
    )


def _remove_byte_spans(data: Column, spans: Column) -> Column:
    retained_segments = F.transform(
        complement_spans(spans, F.length(data)),
        lambda gap: (
            F.substring(data, gap["start"] + 1, gap["end"] - gap["start"]).cast(
                "string"
            )
        ),
    )
    return F.array_join(retained_segments, "").cast("binary")
