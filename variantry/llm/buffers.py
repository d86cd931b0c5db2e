"""NumPy views of Arrow batches, so that tasks work on many texts at once and in bounded memory."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Temporary arrays take some tens of bytes per byte of text, and are fastest while they fit a CPU cache.
SLICE_BYTES = 1 << 18

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of ``strings``, none of them null, end to end, and the ``len(strings) + 1`` bounds between them."""
    binary = strings.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(binary) + 1, binary.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The inverse of :func:`byte_view`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of these ``lengths`` begin when laid end to end, followed by their total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def slice_ranges(strings: pa.Array, n_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive ranges of ``strings`` that hold at most ``n_bytes`` besides their last string."""
    starts = lengths_to_offsets(pc.binary_length(strings).to_numpy() + 1)[:-1]
    cuts = np.flatnonzero(np.diff(starts // n_bytes, prepend=-1)).tolist()
    return (slice(*ends) for ends in pairwise([*cuts, len(strings)]))


def split_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """``batches``, cut by :func:`slice_ranges` of their column ``text``."""
    return (
        batch[rows]
        for batch in batches
        for rows in slice_ranges(batch["text"], n_bytes)
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of unsigned 64-bit ``values``, after which any of their bits can serve as a hash."""
    mixed = (values ^ (values >> 32)) * ODD_MULTIPLIER
    return mixed ^ (mixed >> 29)


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``values[start:end]`` that depends on its content alone; ``values`` are unsigned."""
    size = len(values)
    powers = np.cumprod(np.full(size + 1, ODD_MULTIPLIER))
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(powers[:size] * values, out=sums[1:])
    # Dividing by the power at its start makes a span's polynomial the same wherever it lies.
    shifts = powers[size - starts] * np.uint64(pow(int(ODD_MULTIPLIER), -size, 1 << 64))
    return mix_bits(
        (sums[ends] - sums[starts]) * shifts + (ends - starts).astype(np.uint64)
    )


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive ``hashes``, by the position of its first."""
    n_runs = max(len(hashes) - length + 1, 0)
    runs = hashes[:n_runs]
    for step in range(1, length):
        runs = mix_bits(runs) + hashes[step : step + n_runs]
    return runs
