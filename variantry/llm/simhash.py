"""Near-duplicate detection with SimHash, using an exact, tiled comparison of fingerprints.

The difference in population counts is a lower bound on the Hamming distance between two fingerprints, as is the
sum of those differences over their segments. Distinct fingerprints are therefore grouped into cells of equal
counts and split into tiles, and a pair of tiles is compared (XOR and popcount) only if their counts are within the
radius. Larger corpora use more segments. This does not change the result, but keeps the candidates per tile in
the hundreds rather than letting them grow with the corpus.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from variantry.llm.components import connected_components, spanning_star_forest
from variantry.llm.rows import enrich_rows, utf8_bytes, row_key, temp_column_name
from variantry.scaling.batches import small_batches
from variantry.scaling.scratch import materialize

SEED = 42
_BITS = 64
_SHINGLES_PER_BATCH = 0xFFFF
_MAX_SEGMENTS = 12
_MAX_NEIGHBOUR_CELLS = 4096


def compute_simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute the signed 64-bit SimHash of UTF-8 text by per-bit majority vote over its word shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. Text shorter than ``shingle_words`` forms
    a single shingle, and text with no words hashes to 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_size: int = 1024,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row with only ``key``, ``doc_id``, ``fingerprint``, ``component_id`` (the smallest ID
    in the group) and ``is_first`` (true for the document with that ID). Null and blank texts have fingerprint 0
    and are matched like any other. ``component_id`` is null only if every ID in the group is null.
    """
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("A shingle needs a word, and a distance cannot be negative.")

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    with small_batches(docs.sparkSession):
        fingerprints = materialize(
            docs.select(
                row_key(), "doc_id", simhash_udf(utf8_bytes()).alias("fingerprint")
            ),
            "prints",
        )
    first_docs = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(F.struct("key", "doc_id")).alias("first")
        ),
        "firsts",
    )
    edges = link_similar_fingerprints(
        first_docs.select("fingerprint"), max_distance, tile_size
    )
    # Use each fingerprint's first document as its node, so a component's root is the group's first document.
    for endpoint in ("a", "b"):
        edges = (
            edges.join(first_docs.toDF(endpoint, "first"), endpoint)
            .withColumn(endpoint, F.col("first"))
            .drop("first")
        )
    roots = connected_components(edges).toDF("first", "root")
    representatives = first_docs.join(roots, "first", "left").selectExpr(
        "fingerprint", "nvl(root, first) AS leader"
    )
    return fingerprints.join(representatives, "fingerprint").selectExpr(
        "key",
        "doc_id",
        "fingerprint",
        "leader.doc_id AS component_id",
        "key = leader.key AS is_first",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest ID from each :func:`group_near_duplicates` group, with its columns unchanged."""
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    representative_counts = materialize(
        groups.filter("is_first").groupBy("key").count(), "kept"
    )
    count_column = temp_column_name()
    key_column = temp_column_name()
    enriched = enrich_rows(
        docs,
        representative_counts,
        lambda row: {count_column: row["count"], key_column: row["key"]},
    )
    deduplicated = enriched.filter(F.col(count_column) == 1)
    if not representative_counts.filter("count > 1").isEmpty():
        deduplicated = deduplicated.union(
            enriched.filter(F.col(count_column) > 1).dropDuplicates([key_column])
        )
    return deduplicated.drop(count_column, key_column)


def link_similar_fingerprints(
    fingerprints: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct ``fingerprints``.

    The edges form the same connected components as linking every pair within Hamming distance ``radius``.
    """
    widths = _choose_segment_widths(fingerprints.count(), radius, tile_size)
    base = max(widths) + radius + 1
    with_cell = fingerprints.withColumn(
        "cell", _population_counts(F.col("fingerprint"), widths, base)
    )
    cells = materialize(
        with_cell.groupBy("cell").agg(
            F.ceil(F.count("*") / tile_size).alias("n_tiles")
        ),
        "cells",
    )
    with_tile = with_cell.join(cells, "cell").withColumn(
        "tile", F.expr("pmod(xxhash64(fingerprint), n_tiles)")
    )
    tiles = materialize(
        with_tile.groupBy("cell", "tile").agg(
            F.collect_list("fingerprint").alias("prints")
        ),
        "tiles",
    )

    offsets = F.lit(
        np.array(
            sorted(
                offset
                for offset in _neighbour_offsets(len(widths), radius, base)
                if offset >= 0
            ),
            np.int64,
        )
    )
    neighbours = cells.withColumn("step", F.explode(offsets)).withColumn(
        "other_cell", F.expr("cell + step")
    )
    tile_pairs = (
        neighbours.join(cells.toDF("other_cell", "n_other_tiles"), "other_cell")
        .withColumn("tile", F.expr("explode(sequence(0, n_tiles - 1))"))
        .join(tiles, ["cell", "tile"])
        .withColumn(
            "other_tile",
            F.expr("explode(sequence(if(step = 0, tile, 0), n_other_tiles - 1))"),
        )
        .join(
            tiles.toDF("other_cell", "other_tile", "other_prints"),
            ["other_cell", "other_tile"],
        )
    )
    return tile_pairs.select("prints", "other_prints").mapInArrow(
        partial(_compare_tile_pairs, radius=radius), "a long, b long"
    )


def _compare_tile_pairs(
    tile_pairs: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Compare all fingerprints in each tile pair and yield a spanning forest instead of every matching pair."""
    for batch in tile_pairs:
        forests = []
        for left_tile, right_tile in zip(*batch.columns):
            left = left_tile.values.to_numpy()
            right = right_tile.values.to_numpy()
            distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            if len(matches := np.flatnonzero(distances <= radius)):
                forests.append(
                    spanning_star_forest(
                        left[matches // len(right)], right[matches % len(right)]
                    )
                )
        if forests:
            yield pa.record_batch(
                list(spanning_star_forest(*np.concatenate(forests, axis=1))),
                names=["a", "b"],
            )


def _choose_segment_widths(
    n_fingerprints: int, radius: int, tile_size: int
) -> list[int]:
    """Choose the finest even split of the bits for which a typical fingerprint's cell fills a quarter of a tile."""
    widths = [_BITS]
    for n_segments in range(2, _MAX_SEGMENTS + 1):
        candidate_widths = [
            (_BITS + index) // n_segments for index in range(n_segments)
        ]
        p_same_cell = math.prod(
            math.comb(2 * width, width) / 4**width for width in candidate_widths
        )
        n_neighbours = sum(
            2**n_changed
            * math.comb(n_segments, n_changed)
            * math.comb(radius, n_changed)
            for n_changed in range(_BITS)
        )
        if (
            n_fingerprints * p_same_cell < tile_size / 4
            or n_neighbours > _MAX_NEIGHBOUR_CELLS
        ):
            break
        widths = candidate_widths
    return widths


def _population_counts(bits: Column, widths: list[int], base: int) -> Column:
    """Encode the population counts of the segments of ``bits`` as the digits of one integer in ``base``."""
    segments = (
        F.shiftrightunsigned(F.shiftleft(bits, bit_offset), _BITS - width)
        for bit_offset, width in zip(accumulate(widths, initial=0), widths)
    )
    return sum(
        F.bit_count(segment).cast("long") * base**position
        for position, segment in enumerate(segments)
    )


def _neighbour_offsets(n_digits: int, radius: int, base: int) -> set[int]:
    """Return all offsets that change a cell ID's ``n_digits`` digits by an L1 distance of at most ``radius``."""
    if not n_digits:
        return {0}
    return {
        delta + base * higher_offset
        for delta in range(-radius, radius + 1)
        for higher_offset in _neighbour_offsets(n_digits - 1, radius - abs(delta), base)
    }
