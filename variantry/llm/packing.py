"""Pack documents into training sequences of multiple context sizes (based on Yao et al., 2025).

Documents are hash-partitioned into shards of a few megabytes, which also shuffles them. In each shard:

1. a document is split into chunks of the largest context size, and the remainder goes to the smallest tier it fits;
2. each tier is packed with best-fit decreasing, largest tier first;
3. remaining space is filled from the smaller tiers, and a document is split only when no whole one fits;
4. sequences of the same tier and similar attention cost are grouped into steps to balance load across devices.
"""

import math
from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from itertools import count, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from variantry.llm.buffers import to_binary_array, lengths_to_offsets, split_batches
from variantry.llm.rows import utf8_bytes
from variantry.llm.tokenizing import TextEncoder
from variantry.scaling.hot_keys import task_count

_NUMERIC_COLUMNS = (
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "context_size",
    "step_id",
)
_CHUNK_SCHEMA = (
    f"doc_id long, {', '.join(f'{name} long' for name in _NUMERIC_COLUMNS)}, ids binary"
)


class Piece(NamedTuple):
    """A chunk of ``length`` tokens at offset ``start`` in the document with index ``document``."""

    length: int
    document: int
    start: int

    def split(self, length: int) -> tuple["Piece", "Piece"]:
        """Split this chunk into its first ``length`` tokens and the remainder."""
        return self._replace(length=length), Piece(
            self.length - length, self.document, self.start + length
        )


ContextWindow = list[Piece]


class TrainingStep(NamedTuple):
    """The batch of sequences for one training step."""

    context_size: int
    windows: list[ContextWindow]


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    context_sizes: Sequence[int] = (512, 1024, 2048),
    tokens_per_step: int = 16_384,
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Tokenize ``docs``, append ``eos_token_id`` to each, and return one row per packed document chunk.

    Each row has the chunk's ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens``, its
    ``sequence_id`` and ``offset`` in that sequence, the sequence's ``context_size`` and ``step_id``, and its token
    ``ids`` as little-endian uint32 values. Every token belongs to exactly one chunk. All sequences are full and all
    steps contain ``tokens_per_step`` tokens, except at most one of each per shard. Sequence and step IDs are unique
    but not consecutive.

    Null or empty text produces only ``eos_token_id``. Every row is packed, including duplicates and rows with a
    null ID, and other columns are ignored. The result does not depend on how ``docs`` is partitioned.
    """
    if (
        not context_sizes
        or min(context_sizes) < 1
        or tokens_per_step < 1
        or any(tokens_per_step % n for n in context_sizes)
    ):
        raise ValueError(
            "Context sizes must be positive, and each must divide the tokens of a step."
        )
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), utf8_bytes().alias("text"))
    n_bytes = texts.agg(F.sum(F.length("text") + 64)).first()[0] or 1
    n_shards = math.ceil(n_bytes / shard_bytes)
    # Workers cache broadcast values across tasks, so each worker builds the encoder only once.
    tokenizer_broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def pack_shard(
        shard_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = TextEncoder(
                tokenizer_broadcast.value["definition"]
            )
        sequence_ids = count(shard_key[0].as_py() << 32)
        step_ids = count(shard_key[0].as_py() << 32)
        for doc_pool in _iter_document_pools(batches, 4 * shard_bytes):
            token_ids, doc_offsets = tokenizer_broadcast.value["encoder"].encode(
                doc_pool["text"], eos_token_id
            )
            # Otherwise Arrow retains the memory freed by encoding long after this task, and NumPy cannot reuse it.
            pa.default_memory_pool().release_unused()
            steps = plan_steps(
                np.diff(doc_offsets).tolist(), context_sizes, tokens_per_step
            )
            yield _build_chunk_batch(
                steps,
                doc_pool["doc_id"],
                token_ids,
                doc_offsets,
                sequence_ids,
                step_ids,
            )

    sharded = texts.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_shards))
    )
    return (
        sharded.repartition(min(n_shards, task_count(spark)), "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, _CHUNK_SCHEMA)
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Aggregate :func:`pack_documents` output per sequence: unpadded ``ids``, plus chunk document IDs and lengths."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        chunks.groupBy("step_id", "sequence_id", "context_size")
        .agg(sorted_chunks.alias("pieces"))
        .selectExpr(
            "step_id",
            "sequence_id",
            "context_size",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
            "aggregate(pieces, X'', (ids, piece) -> concat(ids, piece.ids)) AS ids",
        )
    )


def plan_steps(
    doc_lengths: Sequence[int], context_sizes: Sequence[int], tokens_per_step: int
) -> list[TrainingStep]:
    """Pack documents with the given token counts into windows and group the windows into training steps."""
    sizes = sorted(set(context_sizes), reverse=True)
    max_size = sizes[0]
    pending = sorted(
        Piece(min(max_size, length - start), doc_index, start)
        for doc_index, length in enumerate(doc_lengths)
        for start in range(0, length, max_size)
    )
    tiers: dict[int, list[ContextWindow]] = {}
    remaining_chunks: list[Piece] = []
    for size, next_size in pairwise([*sizes, 0]):
        tier_start = bisect_left(pending, (next_size + 1,))
        pending, tier_chunks = pending[:tier_start], pending[tier_start:]
        full_windows, unassigned = _fill_gaps(
            _pack_best_fit(tier_chunks, size), size, pending
        )
        # Smaller tiers keep only complete steps. The rest moves to the largest tier, leaving at most one partial step.
        n_retained = (
            len(full_windows)
            if size == max_size
            else len(full_windows) - len(full_windows) % (tokens_per_step // size)
        )
        tiers[size] = full_windows[:n_retained]
        remaining_chunks += [
            chunk for window in full_windows[n_retained:] for chunk in window
        ] + unassigned
    tiers[max_size] += _pack_sequentially(remaining_chunks, max_size)
    return [
        step
        for size in sizes
        for step in _build_balanced_steps(tiers[size], size, tokens_per_step // size)
    ]


def _pack_best_fit(chunks: list[Piece], context_size: int) -> list[ContextWindow]:
    """Pack sorted ``chunks`` using best-fit decreasing and return the windows, fullest first."""
    windows: list[ContextWindow] = []
    gaps: list[tuple[int, int]] = []
    for chunk in reversed(chunks):
        best_fit_index = bisect_left(gaps, (chunk.length,))
        if best_fit_index == len(gaps):
            gaps.append((context_size, len(windows)))
            windows.append([])
        gap, window_index = gaps.pop(best_fit_index)
        windows[window_index].append(chunk)
        insort(gaps, (gap - chunk.length, window_index))
    return [windows[window_index] for _, window_index in gaps]


def _fill_gaps(
    windows: list[ContextWindow], context_size: int, shorter_chunks: list[Piece]
) -> tuple[list[ContextWindow], list[Piece]]:
    """Fill ``windows`` by consuming ``shorter_chunks``, then chunks from the emptiest windows.

    Returns the full windows and the chunks of ``windows`` that remain unassigned.
    """
    pending = deque(windows)
    full_windows = []
    unassigned = []
    while pending:
        window = pending.popleft()
        gap = context_size - sum(chunk.length for chunk in window)
        while gap and (shorter_chunks or unassigned or pending):
            if not shorter_chunks and not unassigned:
                unassigned = sorted(pending.pop())
            window.append(_pop_best_fit(shorter_chunks or unassigned, gap))
            gap -= window[-1].length
        if gap:
            unassigned += window
        else:
            full_windows.append(window)
    return full_windows, unassigned


def _pop_best_fit(chunks: list[Piece], gap: int) -> Piece:
    """Pop the longest of the sorted ``chunks`` that fits ``gap``, or else split ``gap`` tokens off the shortest."""
    if n_fitting := bisect_left(chunks, (gap + 1,)):
        return chunks.pop(n_fitting - 1)
    head, chunks[0] = chunks[0].split(gap)
    return head


def _pack_sequentially(
    chunks: Iterable[Piece], context_size: int
) -> list[ContextWindow]:
    windows, gap = [], 0
    for chunk in chunks:
        while chunk.length:
            if not gap:
                windows.append([])
                gap = context_size
            head, chunk = chunk.split(min(gap, chunk.length))
            windows[-1].append(head)
            gap -= head.length
    return windows


def _build_balanced_steps(
    windows: list[ContextWindow], context_size: int, batch_size: int
) -> list[TrainingStep]:
    """Group windows into steps by cost: the sum of squared chunk lengths, since attention stays within a chunk."""
    by_cost = sorted(
        windows, key=lambda window: -sum(chunk.length**2 for chunk in window)
    )
    return [
        TrainingStep(context_size, by_cost[start : start + batch_size])
        for start in range(0, len(by_cost), batch_size)
    ]


def _iter_document_pools(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield a shard as one sorted batch, or several if duplicate rows or large texts push it over ``max_bytes``."""
    sort_keys = [("doc_id", "ascending"), ("text", "ascending")]
    buffered, n_bytes = [], 0
    for batch in split_batches(batches):
        if n_bytes > max_bytes:
            yield pa.concat_batches(buffered).sort_by(sort_keys)
            buffered, n_bytes = [], 0
        buffered.append(batch)
        n_bytes += batch.nbytes
    yield pa.concat_batches(buffered).sort_by(sort_keys)


def _build_chunk_batch(
    steps: list[TrainingStep],
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    doc_offsets: np.ndarray,
    sequence_ids: Iterator[int],
    step_ids: Iterator[int],
) -> pa.RecordBatch:
    doc_indices = []
    numeric_rows = []
    chunk_tokens = []
    for step, step_id in zip(steps, step_ids):
        for window, sequence_id in zip(step.windows, sequence_ids):
            offset = 0
            for length, doc_index, start in window:
                tokens = token_ids[doc_offsets[doc_index] : doc_offsets[doc_index + 1]]
                doc_indices.append(doc_index)
                numeric_rows.append(
                    (
                        start,
                        length,
                        len(tokens),
                        sequence_id,
                        offset,
                        step.context_size,
                        step_id,
                    )
                )
                chunk_tokens.append(tokens[start : start + length])
                offset += length
    columns = dict(zip(_NUMERIC_COLUMNS, np.array(numeric_rows, np.int64).T))
    serialized_ids = to_binary_array(
        np.concatenate(chunk_tokens, dtype="<u4").view(np.uint8),
        4 * lengths_to_offsets(columns["length"]),
    )
    return pa.record_batch(
        {"doc_id": doc_ids.take(doc_indices), **columns, "ids": serialized_ids}
    )
