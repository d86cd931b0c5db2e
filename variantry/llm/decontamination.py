"""Detect benchmark contamination in training documents using approximate word-level matching.

An item that allows ``k`` word edits is split into ``k + 1`` segments. By the pigeonhole principle, every match
contains at least one unchanged segment. Exact segment lookups therefore find all candidates, and only the window
around each hit is verified, using Myers' bit-parallel edit distance (1999). Common segments like "one of the"
produce many hits in natural text, so hits are stored in arrays and verified thousands at a time.
"""

import math
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from variantry.llm.buffers import (
    lengths_to_offsets,
    hash_ngrams,
    hash_spans,
    slice_ranges,
    split_batches,
)
from variantry.llm.rows import KEY_TYPE, enrich_rows, utf8_bytes, row_key
from variantry.scaling import batches
from variantry.scaling.scratch import materialize

# Chinese and Japanese are written without spaces, so each of these code points is treated as a word.
_IDEOGRAPHS = range(0x2E80, 0xA000)
_MIN_PREFILTER_BITS = 20
# These two batch sizes bound task memory. They do not limit the total number of hits verified.
_HITS_PER_BATCH = 1 << 17
_WORDS_PER_BATCH = 1 << 16


def flag_contamination(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = 0.25,
    min_words: int = 5,
    passage_words: int = 16,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``leaks`` array with each matched ``item_id`` and its word edit ``distance``.

    An item (``item_id``, ``text``) of ``n`` words matches a document if it is within ``floor(error_rate * n)`` word
    substitutions, insertions or deletions of a span of the text. Case, punctuation and whitespace are ignored.
    Partial overlap also counts as contamination, so an item's overlapping passages of ``passage_words`` words are
    matched the same way. If only a passage matches, the distance is null.

    Null items never match, nor do items under ``min_words`` words, which are too common to indicate contamination.
    Null or empty documents never match either. Items that share an id are reported once, with the minimum distance.

    Documents are searched without a shuffle. Items are broadcast in blocks of about ``block_bytes``, one scan per block.
    """
    if not 0 <= error_rate < 1 or not 1 <= min_words <= passage_words:
        raise ValueError(
            "The error rate must be at least 0 and below 1, and 1 <= min_words <= passage_words."
        )
    build_index = partial(
        _SegmentIndex,
        error_rate=error_rate,
        min_words=min_words,
        passage_words=passage_words,
    )
    texts = docs.select(row_key(), utf8_bytes().alias("text"))
    distinct_items = materialize(
        items.select(
            F.col("item_id").cast("long"), utf8_bytes().alias("text")
        ).distinct(),
        "items",
    )
    n_blocks = math.ceil(
        (distinct_items.agg(F.sum(F.length("text") + 16)).first()[0] or 1) / block_bytes
    )
    matches = []
    for block_id in range(n_blocks):
        block = distinct_items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        )
        broadcast_items = docs.sparkSession.sparkContext.broadcast(
            {"items": [tuple(item) for item in block.collect()]}
        )
        search = partial(
            _search_batches, shared=broadcast_items, build_index=build_index
        )
        with batches.small_batches(docs.sparkSession):
            matches.append(
                materialize(
                    texts.mapInArrow(
                        search, f"key {KEY_TYPE}, item_id long, distance int"
                    ),
                    "leaks",
                )
            )
        broadcast_items.destroy()
    best_matches = (
        reduce(DataFrame.union, matches)
        .groupBy("key", "item_id")
        .agg(F.min("distance").alias("distance"))
    )
    leaks = best_matches.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("item_id", "distance"))).alias("leaks")
    )
    return enrich_rows(
        docs,
        leaks,
        lambda match: {
            "contaminated": match.isNotNull(),
            "leaks": F.coalesce(
                match["leaks"],
                F.array().cast("array<struct<item_id: long, distance: int>>"),
            ),
        },
    )


def min_edit_distances(
    patterns: np.ndarray, lengths: np.ndarray, texts: np.ndarray
) -> np.ndarray:
    """Compute the row-wise minimum edit distance from ``patterns``, truncated to ``lengths``, to any span of ``texts``.

    Each column of the edit-distance matrix is encoded as two bit vectors: its positive and negative vertical deltas.
    The vectors of all patterns are packed into one integer, separated by guard bits that stop carry propagation.
    """
    lanes = np.pad(patterns, ((0, 0), (0, 1)))
    last_byte, last_bit = np.divmod(
        np.arange(0, lanes.size, lanes.shape[1]) + lengths - 1, 8
    )

    def pack_bits(flags: np.ndarray) -> int:
        return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")

    def get_last_row_bits(bits: int) -> np.ndarray:
        return (
            np.frombuffer(bits.to_bytes(lanes.size // 8 + 1, "little"), np.uint8)[
                last_byte
            ]
            >> last_bit
            & 1
        )

    row_mask = pack_bits(np.arange(lanes.shape[1]) < lengths[:, None])
    vertical_pos, vertical_neg = row_mask, 0
    min_distances = distances = lengths
    for symbols in texts.T:
        matches = (pack_bits(lanes == symbols[:, None]) & row_mask) | vertical_neg
        diagonal = (((matches & vertical_pos) + vertical_pos) ^ vertical_pos) | matches
        horizontal_pos = vertical_neg | (~(diagonal | vertical_pos) & row_mask)
        horizontal_neg = vertical_pos & diagonal
        distances = (
            distances
            + get_last_row_bits(horizontal_pos)
            - get_last_row_bits(horizontal_neg)
        )
        min_distances = np.minimum(min_distances, distances)
        vertical_neg = (horizontal_pos << 1) & diagonal & row_mask
        vertical_pos = (
            (horizontal_neg << 1) | ~((horizontal_pos << 1) | diagonal)
        ) & row_mask
    return min_distances


class _Patterns(NamedTuple):
    """Search patterns (whole items and their passages), with their word spans within a block and edit budgets."""

    items: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    budgets: np.ndarray
    is_whole: np.ndarray

    @classmethod
    def of_items(
        cls,
        word_counts: np.ndarray,
        error_rate: float,
        min_words: int,
        passage_words: int,
    ) -> "_Patterns":
        """Build the patterns for items with the given ``word_counts``."""
        eligible_items = np.flatnonzero(word_counts >= min_words)
        stride = max(math.floor(error_rate * passage_words), 1)
        last_start = word_counts - passage_words
        item_idx, passage_idx = _expand_group_indices(
            np.where(last_start > 0, (last_start - 1) // stride + 2, 0)
        )
        items = np.concatenate([eligible_items, item_idx])
        offsets = np.concatenate(
            [
                np.zeros_like(eligible_items),
                np.minimum(passage_idx * stride, last_start[item_idx]),
            ]
        )
        lengths = np.concatenate(
            [word_counts[eligible_items], np.full_like(item_idx, passage_words)]
        )
        budgets = (error_rate * lengths).astype(np.int64)
        return cls(
            items,
            lengths_to_offsets(word_counts)[items] + offsets,
            lengths,
            budgets,
            lengths == word_counts[items],
        )

    def pieces(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split each pattern into ``budget + 1`` segments and return their pattern indices, offsets and lengths."""
        pattern_ids, ordinals = _expand_group_indices(self.budgets + 1)
        lengths = self.lengths[pattern_ids]
        n_segments = self.budgets[pattern_ids] + 1
        offsets = (lengths * ordinals // n_segments).astype(np.int32)
        return (
            pattern_ids.astype(np.int32),
            offsets,
            (lengths * (ordinals + 1) // n_segments - offsets).astype(np.int32),
        )


class _SegmentIndex:
    """Index of the pattern segments in a block of items, stored as arrays sorted by hash."""

    def __init__(
        self,
        items: list[tuple[int | None, bytes]],
        error_rate: float,
        min_words: int,
        passage_words: int,
    ) -> None:
        self.item_ids, texts = zip(*items or [(None, b"")])
        words, text_offsets = zip(
            *(_hash_words(texts[rows]) for rows in slice_ranges(pa.array(texts)))
        )
        self.words = np.concatenate(words)
        word_counts = np.concatenate([np.diff(chunk) for chunk in text_offsets])
        self.patterns = _Patterns.of_items(
            word_counts, error_rate, min_words, passage_words
        )

        pattern_ids, offsets, lengths = self.patterns.pieces()
        self.piece_lengths = np.unique(lengths).tolist()
        hashes = np.zeros(len(pattern_ids), np.uint64)
        for length in self.piece_lengths:
            mask = lengths == length
            hashes[mask] = hash_ngrams(self.words, length)[
                self.patterns.starts[pattern_ids[mask]] + offsets[mask]
            ]
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.owners = pattern_ids[order]
        self.offsets = offsets[order]
        # Most n-grams match no segment, so a hash-prefix prefilter rejects them without a binary search.
        self.sieve_shift = 64 - max((8 * len(hashes)).bit_length(), _MIN_PREFILTER_BITS)
        self.sieve = np.zeros(1 << (64 - self.sieve_shift), bool)
        self.sieve[(hashes >> self.sieve_shift).view(np.int64)] = True

    def matches(
        self, words: np.ndarray, text_offsets: np.ndarray
    ) -> Iterator[tuple[int, int | None, int | None]]:
        """Yield (text index, item id, distance) for each match in ``words``, split into texts by ``text_offsets``."""
        for positions, segment_ids in self._hits(words):
            for text_ids, pattern_ids, starts in self._candidates(
                positions, segment_ids, text_offsets
            ):
                distances = self._distances(
                    pattern_ids, words, starts, text_offsets[text_ids + 1]
                )
                is_match = distances <= self.patterns.budgets[pattern_ids]
                for text_id, pattern_id, distance in np.column_stack(
                    [text_ids, pattern_ids, distances]
                )[is_match].tolist():
                    item_id = self.item_ids[self.patterns.items[pattern_id]]
                    yield text_id, item_id, (
                        distance if self.patterns.is_whole[pattern_id] else None
                    )

    def _hits(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (start position, segment index) for every exact segment match in ``words``."""
        if not self.piece_lengths:
            return
        ngrams = [hash_ngrams(words, length) for length in self.piece_lengths]
        candidates = [
            np.flatnonzero(self.sieve[(hashes >> self.sieve_shift).view(np.int64)])
            for hashes in ngrams
        ]
        positions = np.concatenate(candidates)
        probes = np.concatenate(
            [hashes[idx] for hashes, idx in zip(ngrams, candidates)]
        )
        lower_bounds = np.searchsorted(self.hashes, probes)
        hit_offsets = lengths_to_offsets(
            np.searchsorted(self.hashes, probes, side="right") - lower_bounds
        )
        for batch_start in range(0, hit_offsets[-1], _HITS_PER_BATCH):
            hits = np.arange(
                batch_start, min(batch_start + _HITS_PER_BATCH, hit_offsets[-1])
            )
            probe_idx = np.searchsorted(hit_offsets, hits, side="right") - 1
            yield positions[probe_idx], lower_bounds[probe_idx] + hits - hit_offsets[
                probe_idx
            ]

    def _candidates(
        self, positions: np.ndarray, segment_ids: np.ndarray, text_offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield candidate windows as (text index, pattern index, start position), batched by similar pattern length.

        Hits are deduplicated into buckets of about a quarter of the pattern length, which keeps periodic text cheap.
        """
        text_ids = np.searchsorted(text_offsets, positions, side="right") - 1
        pattern_ids = self.owners[segment_ids]
        aligned = positions - self.offsets[segment_ids]
        starts = (
            aligned
            - aligned % (self.patterns.lengths[pattern_ids] // 4 + 1)
            - self.patterns.budgets[pattern_ids]
        )
        windows = np.stack(
            [text_ids, pattern_ids, np.maximum(starts, text_offsets[text_ids])]
        )
        windows = windows[
            :,
            np.unique(windows[1] * text_offsets[-1] + windows[2], return_index=True)[1],
        ]
        _, size_classes = np.frexp(self.patterns.lengths[windows[1]] - 1)
        for size_class in np.unique(size_classes).tolist():
            group = windows[:, size_classes == size_class]
            batch_size = max(_WORDS_PER_BATCH >> size_class, 1)
            yield from np.split(
                group, range(batch_size, group.shape[1], batch_size), axis=1
            )

    def _distances(
        self,
        pattern_ids: np.ndarray,
        words: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> np.ndarray:
        """Compute each pattern's minimum edit distance in the window at ``starts``, bounded by the text ``ends``."""
        lengths = self.patterns.lengths[pattern_ids]
        budgets = self.patterns.budgets[pattern_ids]
        patterns = self.words.take(
            self.patterns.starts[pattern_ids, None] + np.arange(lengths.max()),
            mode="clip",
        )
        indices = starts[:, None] + np.arange(
            (lengths + lengths // 4 + 2 * budgets).max()
        )
        return min_edit_distances(
            patterns,
            lengths,
            np.where(indices < ends[:, None], words.take(indices, mode="clip"), 0),
        )


def _search_batches(
    batches: Iterator[pa.RecordBatch],
    shared: Broadcast,
    build_index: Callable[[list], _SegmentIndex],
) -> Iterator[pa.RecordBatch]:
    # Workers reuse broadcast values across tasks, so the index is built only once per worker.
    if "index" not in shared.value:
        shared.value["index"] = build_index(shared.value["items"])
    for batch in split_batches(batches):
        if matches := set(
            shared.value["index"].matches(*_hash_words(batch["text"].to_pylist()))
        ):
            text_ids, item_ids, distances = zip(*matches)
            yield pa.record_batch(
                {
                    "key": batch["key"].take(list(text_ids)),
                    "item_id": pa.array(item_ids, pa.int64()),
                    "distance": pa.array(distances, pa.int32()),
                }
            )


def _hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize ``texts`` into case-folded alphanumeric words and return the word hashes and per-text offsets."""
    normalized = [
        unicodedata.normalize("NFKC", text.decode(errors="replace")).casefold() + " "
        for text in texts
    ]
    code_points = np.frombuffer("".join([" ", *normalized]).encode("utf-32-le"), "<u4")
    in_word = np.strings.isalnum(code_points.view("<U1"))
    can_extend_word = in_word & (
        (code_points < _IDEOGRAPHS.start) | (code_points >= _IDEOGRAPHS.stop)
    )
    is_boundary = ~(can_extend_word[:-1] & can_extend_word[1:])
    starts = np.flatnonzero(is_boundary & in_word[1:]) + 1
    ends = np.flatnonzero(is_boundary & in_word[:-1]) + 1
    return hash_spans(code_points, starts, ends), np.searchsorted(
        starts, lengths_to_offsets([len(text) for text in normalized])
    )


def _expand_group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group ``sizes`` into each element's group index and position within its group."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return group_ids, np.arange(len(group_ids)) - lengths_to_offsets(sizes)[group_ids]
