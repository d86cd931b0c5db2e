"""Test exact substring deduplication against a brute-force count of all sliding byte windows."""

import hashlib
import random
import re
from collections import Counter
from itertools import compress, pairwise

import numpy as np
import pytest

from tests.llm.support import (
    assert_columns_preserved,
    count_rows_by,
    read_documents,
    create_test_df,
    edge_case_documents,
    generate_prose,
)
from variantry.llm import queries
from variantry.llm.suffix_dedup import remove_repeated_bytes
from variantry.llm.suffix_sort import deep_shallow_sort


def reference_dedup(docs, window_size):
    """Yield the ID, original bytes, removed spans and retained bytes of each document."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    counts = Counter(
        hash(data[i : i + window_size])
        for _, data in encoded_docs
        for i in range(len(data) - window_size + 1)
    )
    for doc_id, data in encoded_docs:
        keep_mask = bytearray(b"\x01" * len(data))
        for i in range(len(data) - window_size + 1):
            if counts[hash(data[i : i + window_size])] > 1:
                keep_mask[i : i + window_size] = bytes(window_size)
        yield doc_id, data, tuple(
            match.span() for match in re.finditer(b"\x00+", keep_mask)
        ), bytes(compress(data, keep_mask))


def assert_matches_reference(spark, docs, window_size, **options):
    rows = remove_repeated_bytes(
        create_test_df(spark, docs), window_size, **options
    ).collect()
    assert_columns_preserved(rows)
    actual = Counter(
        (row.doc_id, tuple(map(tuple, row.removed_spans)), bytes(row.kept_bytes))
        for row in rows
    )
    assert actual == Counter(
        (doc_id, spans, kept_bytes)
        for doc_id, _, spans, kept_bytes in reference_dedup(docs, window_size)
    )


def test_sample_documents_match_reference(spark, sample):
    assert count_rows_by(
        queries.suffix_array_dedup(spark, sample.folder), "*"
    ) == Counter(
        (
            doc_id,
            len(data),
            len(data) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, data, spans, kept_bytes in reference_dedup(
            read_documents(sample), 200
        )
    )


def test_edge_case_documents_and_repeat_boundaries_match_reference(spark):
    passage = generate_prose("passage", 99).replace("é", "e")
    other = generate_prose("other", 99).replace("é", "e")
    assert_matches_reference(
        spark,
        edge_case_documents()
        + [
            (1, f"<{passage[:200]}>"),
            (2, f"[{passage[:200]}]"),
            (3, f"<{other[:199]}>"),
            (4, f"[{other[:199]}]"),
            (5, passage[:100]),
            (6, passage[100:200]),
            (7, "a" * 200),
            (8, "b" * 201),
            (9, "ab" * 3000),
            (10, f"é{other[200:410]}é"),
            (11, f"©{other[200:410]}è"),
            (12, "\x00" * 199),
            (13, "\x00" * 200),
            (14, generate_prose("long", 60_000)[200_000:]),
        ],
        200,
    )


def test_periodic_substrings_of_varying_period_and_length_match_reference(spark):
    rng = random.Random(0)
    patterns = ["".join(rng.choices("abcdefgh", k=period)) for period in range(1, 150)]
    docs = [
        (len(pattern), f"<{(pattern * 900)[:rng.randint(150, 900)]}>")
        for pattern in patterns + patterns[::5]
    ]
    assert_matches_reference(spark, docs, 200)


@pytest.mark.parametrize("size", [20, 200])
def test_splitting_skewed_buckets_preserves_results(spark, tiny_limits, size):
    rng = random.Random(size)

    def generate_text(length):
        return "".join(rng.choices("ab", k=length))

    passages = [
        generate_text(size // 2),
        generate_text(size - 3),
        generate_text(2 * size),
    ]
    docs = [
        (i, generate_text(size) + rng.choice(passages) + generate_text(size))
        for i in range(150)
    ]
    assert_matches_reference(
        spark, docs + [(200 + i, docs[0][1]) for i in range(75)], size, max_bucket=16
    )


@pytest.mark.parametrize("shallow_bytes", [8, 16, 64])
def test_deep_shallow_sort_orders_each_bucket(shallow_bytes):
    rng = np.random.default_rng(shallow_bytes)
    suffixes = rng.choice(np.uint8([0, 97, 255]), (3000, 40), p=[0.02, 0.96, 0.02])
    bucket_offsets = np.array([0, 1, 3, 1000, 3000])
    expected = [
        i
        for bounds in pairwise(bucket_offsets)
        for i in sorted(range(*bounds), key=lambda i: suffixes[i].tobytes())
    ]
    assert (
        deep_shallow_sort(suffixes, bucket_offsets, shallow_bytes).tolist() == expected
    )
