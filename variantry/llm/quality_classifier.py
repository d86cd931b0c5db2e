"""Score document quality with logistic regression on hashed word n-grams.

Training uses follow-the-regularized-leader updates (FTRL-Proximal; McMahan et al., 2013). Each shard of the
examples is trained in one task, and the shards' states are averaged after every epoch. Only the model, whose size
is fixed by the number of hash buckets, is collected to the driver.

Each example is one row, and rows are sent to Python in small batches. Parquet and Arrow keep several copies of a row
or batch in off-heap buffers, and executors rarely release that memory.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from variantry.llm.buffers import (
    ODD_MULTIPLIER,
    to_binary_array,
    to_byte_buffer,
    hash_ngrams,
    hash_spans,
    slice_ranges,
    split_batches,
)
from variantry.llm.rows import utf8_bytes, row_key
from variantry.scaling import batches
from variantry.scaling.scratch import materialize

# Indexed by byte value: 0 for whitespace, 1 for alphanumeric and non-ASCII bytes, 2 for punctuation.
_BYTE_CLASSES = np.uint8(
    [
        0 if byte <= 0x20 else 1 if byte > 0x7F or chr(byte).isalnum() else 2
        for byte in range(256)
    ]
)
_FEATURE_ENTRY_DTYPE = np.dtype([("feature", "<i4"), ("value", "<f4")])
_REPEAT_MARKER_HASH = ODD_MULTIPLIER
_MAX_MARGIN = 35.0
_SHARD_BYTES = 8 << 20
_N_BLOCKS = 32
_STATE_BLOCK_SCHEMA = "block long, values binary"
_EXAMPLE_SCHEMA = "shard long, draw long, label double, features binary"


@dataclass(frozen=True)
class ClassifierSettings:
    """Feature extraction settings and training hyperparameters."""

    max_ngram: int = 2
    hash_bits: int = 18
    #: Maximum number of labelled documents to train on, sampled by a hash of their ID.
    max_examples: int = 50_000
    shard_examples: int = 2_000
    epochs: int = 3
    #: Minimum updates per shard per epoch. Small shards get extra passes until they reach it.
    min_updates: int = 2_000
    learning_rate: float = 8.0
    smoothing: float = 1.0
    l1: float = 0.3
    l2: float = 0.01


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model with one weight per hash bucket, followed by the intercept."""

    weights: np.ndarray
    settings: ClassifierSettings

    def score(self, docs: DataFrame, output_column: str = "score") -> DataFrame:
        """Add the probability of label 1 as ``output_column``, using the full ``text`` as the only input.

        Null or blank text has no features, so its score depends only on the intercept.
        """
        weights_broadcast = docs.sparkSession.sparkContext.broadcast(self.weights)
        settings = self.settings

        @F.arrow_udf("double")
        def predict_probability(texts: pa.Array) -> pa.Array:
            weights = weights_broadcast.value
            margins = np.zeros(len(texts))
            for row_slice in slice_ranges(texts):
                row_indices, features, values = extract_ngram_features(
                    texts[row_slice], settings
                )
                margins[row_slice] = np.bincount(
                    row_indices,
                    weights[features] * values,
                    row_slice.stop - row_slice.start,
                )
            return pa.array(_sigmoid(margins + weights[-1]))

        # Mark the UDF nondeterministic so that filtering on the score does not make Spark evaluate it twice.
        return docs.withColumn(
            output_column, predict_probability.asNondeterministic()(utf8_bytes())
        )


def is_held_out(n_folds: int = 5) -> Column:
    """Return whether ``doc_id`` is in the test fold: the CRC-32 of its string form is divisible by ``n_folds``."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(0)


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    settings: ClassifierSettings = ClassifierSettings(),
) -> QualityModel:
    """Fit a model on the ``docs`` that have a ``quality`` of 0 or 1 in ``labels``, joined on ``doc_id``.

    Rows with a null ID or any other label are ignored. Duplicate rows count once, and conflicting labels for a
    document are averaged. With no training examples, every text scores 0.5. Training is deterministic
    regardless of how the inputs are partitioned.
    """
    state = np.zeros((2, (1 << settings.hash_bits) + 1))
    with batches.small_batches(docs.sparkSession):
        examples = materialize(_build_examples(docs, labels, settings), "examples")
        n_shards = examples.select("shard").distinct().count()
        for _ in range(settings.epochs if n_shards else 0):
            mean_state, n_runs = _run_epoch(examples, state, settings)
            # Each shard is stored contiguously, so a shuffle is needed only if Spark splits a file mid-shard.
            if n_runs > n_shards:
                examples = _repartition_by_shard(examples, n_shards)
                mean_state, _ = _run_epoch(examples, state, settings)
            state = mean_state
    return QualityModel(_weights(*state, settings), settings)


def extract_ngram_features(
    texts: pa.Array, settings: ClassifierSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalized sparse vectors for UTF-8 ``texts`` as (row indices, hash buckets, values).

    A word is a case-sensitive run of alphanumerics or of punctuation. An alphanumeric word equal to the previous
    one is replaced by a repeat marker, so repetition produces the same feature for any word. Each value is the
    square root of the bucket's relative frequency in the text.
    """
    data, offsets = to_byte_buffer(texts)
    byte_classes = _BYTE_CLASSES[data]
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = byte_classes[boundaries[:-1]] > 0
    starts = boundaries[:-1][is_word]
    word_hashes = hash_spans(data, starts, boundaries[1:][is_word])
    row_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )
    alnum_indices = np.flatnonzero(byte_classes[starts] == 1)
    word_hashes[
        alnum_indices[1:][
            (np.diff(word_hashes[alnum_indices]) == 0)
            & (np.diff(row_indices[alnum_indices]) == 0)
        ]
    ] = _REPEAT_MARKER_HASH

    entries = []
    for ngram_size in range(1, settings.max_ngram + 1):
        buckets = (
            hash_ngrams(word_hashes, ngram_size) >> (64 - settings.hash_bits)
        ).view(np.int64)
        start_rows = row_indices[: len(buckets)]
        entries.append(
            (start_rows << settings.hash_bits | buckets)[
                start_rows == row_indices[ngram_size - 1 :]
            ]
        )
    unique_entries, counts = np.unique(np.concatenate(entries), return_counts=True)
    row_indices = unique_entries >> settings.hash_bits
    features = unique_entries & ((1 << settings.hash_bits) - 1)
    return (
        row_indices,
        features,
        np.sqrt(counts / np.bincount(row_indices, counts)[row_indices]),
    )


def _build_examples(
    docs: DataFrame, labels: DataFrame, settings: ClassifierSettings
) -> DataFrame:
    """Build sharded training examples with ``label``, ``features`` and ``draw``, a hash that orders each shard."""
    valid_labels = labels.select("doc_id", F.col("quality").cast("double")).filter(
        "quality IN (0, 1)"
    )
    doc_sizes = docs.groupBy("doc_id").agg(
        F.max(F.length(utf8_bytes())).alias("n_bytes")
    )
    doc_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .join(doc_sizes, "doc_id")
    )
    sampled_labels = materialize(
        doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.max_examples),
        "chosen",
    )
    n_examples, n_bytes = sampled_labels.selectExpr(
        "count(*)", "nvl(sum(n_bytes), 0)"
    ).first()
    n_shards = math.ceil(
        max(n_examples / settings.shard_examples, n_bytes / _SHARD_BYTES, 1)
    )

    def featurize(text_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(text_batches):
            row_indices, buckets, values = extract_ngram_features(
                batch["text"], settings
            )
            offsets = (
                np.searchsorted(row_indices, np.arange(len(batch) + 1))
                * _FEATURE_ENTRY_DTYPE.itemsize
            )
            features = to_binary_array(
                np.rec.fromarrays([buckets, values], _FEATURE_ENTRY_DTYPE).view(
                    np.uint8
                ),
                offsets,
            )
            yield batch.select(["shard", "draw", "label"]).append_column(
                "features", features
            )

    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(
            F.xxhash64(row_key()).alias("draw"), "label", utf8_bytes().alias("text")
        )
    )
    sharded = examples.distinct().withColumn("shard", F.pmod("draw", F.lit(n_shards)))
    return _repartition_by_shard(sharded, n_shards).mapInArrow(
        featurize, _EXAMPLE_SCHEMA
    )


def _repartition_by_shard(examples: DataFrame, n_shards: int) -> DataFrame:
    return examples.repartition(n_shards, "shard").sortWithinPartitions("shard")


def _run_epoch(
    examples: DataFrame, state: np.ndarray, settings: ClassifierSettings
) -> tuple[np.ndarray, int]:
    """Train from ``state`` on each contiguous run of a shard's rows; return the mean state and the run count."""
    state_broadcast = examples.sparkSession.sparkContext.broadcast(state)
    blocks = examples.mapInArrow(
        partial(_train_partition, shared=state_broadcast, settings=settings),
        _STATE_BLOCK_SCHEMA,
    )
    mean_blocks = sorted(
        blocks.groupBy("block")
        .applyInArrow(_average_state_blocks, f"{_STATE_BLOCK_SCHEMA}, n_terms long")
        .collect()
    )
    state_broadcast.destroy()
    return (
        np.frombuffer(b"".join(block.values for block in mean_blocks)).reshape(
            state.shape
        ),
        mean_blocks[0].n_terms,
    )


def _train_partition(
    examples: Iterator[pa.RecordBatch], shared: Broadcast, settings: ClassifierSettings
) -> Iterator[pa.RecordBatch]:
    """Train on each shard, starting from the broadcast state, and yield the updated states in blocks."""
    for _, shard_rows in groupby(
        (example for batch in examples for example in batch.to_pylist()),
        itemgetter("shard"),
    ):
        state = _fit_shard(
            shared.value, sorted(shard_rows, key=itemgetter("draw")), settings
        )
        for block_index, block in enumerate(np.array_split(state.ravel(), _N_BLOCKS)):
            yield pa.record_batch({"block": [block_index], "values": [block.tobytes()]})


def _fit_shard(
    initial_state: np.ndarray, shard: list[dict], settings: ClassifierSettings
) -> np.ndarray:
    state = initial_state.copy()
    for _ in range(math.ceil(settings.min_updates / len(shard))):
        for example in shard:
            _ftrl_update(
                state,
                np.frombuffer(example["features"], _FEATURE_ENTRY_DTYPE),
                example["label"],
                settings,
            )
    return state


def _ftrl_update(
    state: np.ndarray, entries: np.ndarray, label: float, settings: ClassifierSettings
) -> None:
    """Apply one FTRL update to ``state`` in place.

    Per feature, ``z`` accumulates gradients minus the proximal terms, and ``grad_sq_sum`` the squared gradients.
    """
    z, grad_sq_sum = state
    features = np.append(entries["feature"], len(z) - 1)
    values = np.append(entries["value"], 1.0)
    old_sq_sum = grad_sq_sum[features]
    weights = _weights(z[features], old_sq_sum, settings)
    gradient = (_sigmoid(np.sum(weights * values)) - label) * values
    grad_sq_sum[features] = new_sq_sum = old_sq_sum + gradient**2
    z[features] += (
        gradient
        - (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / settings.learning_rate * weights
    )


def _average_state_blocks(blocks: pa.Table) -> pa.Table:
    """Average one state block across shards, sorting first so the result does not depend on row order."""
    sorted_values = sorted(blocks["values"].to_pylist())
    mean = sum(map(np.frombuffer, sorted_values)) / len(sorted_values)
    return pa.table(
        {
            "block": blocks["block"][:1],
            "values": [mean.tobytes()],
            "n_terms": [len(sorted_values)],
        }
    )


def _weights(
    z: np.ndarray, grad_sq_sum: np.ndarray, settings: ClassifierSettings
) -> np.ndarray:
    """Compute the weights that minimize the regularized loss so far; exactly zero where ``abs(z) <= l1``."""
    denominator = (
        settings.smoothing + np.sqrt(grad_sq_sum)
    ) / settings.learning_rate + settings.l2
    return -np.sign(z) * np.maximum(np.abs(z) - settings.l1, 0) / denominator


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -_MAX_MARGIN, _MAX_MARGIN)))
