"""Deep-shallow suffix sorting within a single task (Manzini and Ferragina, 2004).

Multikey quicksort orders the suffixes up to a shallow depth. Suffixes that still tie share a long prefix, where
quicksort would waste time comparing equal bytes, so each tied group is sorted with a blind trie instead.
"""

from collections.abc import Iterator

import numpy as np

from variantry.llm.buffers import lengths_to_offsets

WORD_BYTES = 8


def deep_shallow_sort(
    suffixes: np.ndarray, bucket_bounds: np.ndarray, shallow_bytes: int
) -> np.ndarray:
    """Return the row indices that sort ``suffixes`` within each bucket of consecutive rows.

    ``suffixes`` is a byte matrix whose width is a multiple of ``WORD_BYTES``. The sort is stable.
    """
    width = suffixes.shape[1]
    words = suffixes.view(">u8")[:, : max(shallow_bytes // WORD_BYTES, 1)].astype(
        np.uint64
    )
    order = np.arange(len(suffixes))
    suffix_bytes = suffixes.tobytes()
    tied_ranges = list(_multikey_quicksort(words, order, bucket_bounds))
    rows = order.tolist()
    for start, end in tied_ranges:
        trie = BlindTrie()
        for row in rows[start:end]:
            trie.insert(suffix_bytes[row * width : (row + 1) * width], row)
        rows[start:end] = trie.in_order()
    return np.array(rows, np.int64)


def common_prefix_lengths(sorted_rows: np.ndarray) -> np.ndarray:
    """Return the common prefix length of each byte matrix row and its predecessor, with 0 for the first row."""
    mismatches = sorted_rows[1:] != sorted_rows[:-1]
    return np.concatenate(
        [
            [0],
            np.where(
                mismatches.any(axis=1), mismatches.argmax(axis=1), sorted_rows.shape[1]
            ),
        ]
    )


class BlindTrie:
    """A compacted trie over equal-length strings whose nodes store a branching depth instead of a full prefix.

    Insertion descends using only the branching bytes, so it needs just one full string comparison.
    """

    def __init__(self) -> None:
        # A node is a leaf string or a (depth, children by byte at that depth) tuple. The root is stored under key 0.
        self._top: dict[int, bytes | tuple[int, dict]] = {}
        self._rows: dict[bytes, list[int]] = {}

    def insert(self, string: bytes, row: int) -> None:
        """Insert ``string`` and associate it with the index ``row``."""
        self._rows.setdefault(string, []).append(row)
        leaf = self._top.setdefault(0, string)
        while isinstance(leaf, tuple):
            depth, children = leaf
            leaf = children.get(string[depth]) or next(iter(children.values()))
        if leaf == string:
            return
        lcp = (
            len(string)
            - ((int.from_bytes(leaf) ^ int.from_bytes(string)).bit_length() + 7) // 8
        )
        siblings, byte = self._top, 0
        while isinstance(node := siblings.get(byte), tuple) and node[0] <= lcp:
            siblings, byte = node[1], string[node[0]]
        siblings[byte] = (
            string if node is None else (lcp, {leaf[lcp]: node, string[lcp]: string})
        )

    def in_order(self) -> list[int]:
        """Return the row indices in lexicographic order of their strings."""
        rows, stack = [], list(self._top.values())
        while stack:
            node = stack.pop()
            if isinstance(node, tuple):
                stack.extend(node[1][byte] for byte in sorted(node[1], reverse=True))
            else:
                rows.extend(self._rows[node])
        return rows


def _multikey_quicksort(
    words: np.ndarray, order: np.ndarray, bounds: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Sort ``order`` in place by the rows of ``words``, and yield the ranges that tie on every word.

    Each vectorised step applies a three-way partition to all active ranges, and the part equal to the pivot
    advances to the next word. Pivots are chosen at random, which affects only the running time.
    """
    starts, sizes = bounds[:-1], np.diff(bounds)
    depths = np.zeros(len(starts), np.int64)
    rng = np.random.default_rng(0)
    while True:
        needs_deep_sort = (sizes > 1) & (depths == words.shape[1])
        yield from zip(
            starts[needs_deep_sort].tolist(), (starts + sizes)[needs_deep_sort].tolist()
        )
        is_active = (sizes > 1) & ~needs_deep_sort
        starts = starts[is_active]
        sizes = sizes[is_active]
        depths = depths[is_active]
        if not len(starts):
            return
        range_ids = np.repeat(np.arange(len(starts)), sizes)
        positions = (
            np.arange(len(range_ids))
            + (starts - lengths_to_offsets(sizes)[:-1])[range_ids]
        )
        keys = words[order[positions], depths[range_ids]]
        pivots = words[order[starts + rng.integers(sizes)], depths][range_ids]
        partition_ids = 3 * range_ids + (keys >= pivots) + (keys > pivots)
        order[positions] = order[positions[np.argsort(partition_ids, kind="stable")]]
        counts = np.bincount(partition_ids, minlength=3 * len(starts)).reshape(-1, 3)
        starts = (starts[:, None] + counts.cumsum(axis=1) - counts).ravel()
        sizes = counts.ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()
