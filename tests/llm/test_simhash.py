"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random
import re
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    assert_columns_preserved,
    count_rows_by,
    read_documents,
    create_test_df,
    edge_case_documents,
    generate_prose,
)
from variantry.llm import queries
from variantry.llm.components import connected_components
from variantry.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    group_near_duplicates,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(fingerprints, radius):
    unvisited, groups = set(fingerprints), []
    while unvisited:
        group = [unvisited.pop()]
        for member in group:
            neighbors = {
                other
                for other in unvisited
                if ((member ^ other) % 2**64).bit_count() <= radius
            }
            unvisited -= neighbors
            group += neighbors
        groups.append(group)
    return groups


def expected_rows(docs):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in docs]
    row_counts = Counter()
    for group in reference_groups([fingerprint for _, fingerprint in fingerprints], 3):
        members = [
            (doc_id, fingerprint)
            for doc_id, fingerprint in fingerprints
            if fingerprint in group
        ]
        component_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        row_counts.update(
            (doc_id, f"{fingerprint:016x}", component_id)
            for doc_id, fingerprint in members
        )
    return row_counts


def test_sample_documents_match_reference(spark, sample):
    assert count_rows_by(
        queries.simhash_near_dedup(spark, sample.folder), "*"
    ) == expected_rows(read_documents(sample))


def test_groups_edge_case_documents_and_keeps_one_per_group(spark):
    near_duplicates = [
        (i, f"{generate_prose('near', 800).upper()} extra{i}") for i in range(20)
    ]
    docs = edge_case_documents() + near_duplicates
    expected = expected_rows(docs)
    groups_df = group_near_duplicates(create_test_df(spark, docs))
    assert (
        count_rows_by(
            groups_df,
            "doc_id",
            "lower(lpad(hex(fingerprint), 16, '0'))",
            "component_id",
        )
        == expected
    )

    deduped_rows = drop_near_duplicates(create_test_df(spark, docs)).collect()
    assert_columns_preserved(deduped_rows)
    assert Counter(row.doc_id for row in deduped_rows) == Counter(
        doc_id for doc_id, _, component_id in expected if doc_id == component_id
    )


@pytest.mark.parametrize("radius, tile_size", [(3, 4), (5, 64)])
def test_tiling_preserves_connected_components(spark, radius, tile_size):
    rng = random.Random(radius)
    fingerprints = {0, -1, 1, -2, -(2**63)}
    for _ in range(60):
        fingerprint = rng.getrandbits(64)
        for _ in range(rng.randint(1, 40)):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 1))
            )
            fingerprints.add(fingerprint - 2**63)
    edges_df = link_similar_fingerprints(
        spark.createDataFrame(zip(fingerprints), "fingerprint long"), radius, tile_size
    )
    expected = {
        (node, min(group))
        for group in reference_groups(fingerprints, radius)
        for node in group
        if node != min(group)
    }
    assert count_rows_by(connected_components(edges_df), "node", "root") == Counter(
        expected
    )


def test_connected_components_on_long_path_and_star_graphs(spark):
    path_nodes = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, leaf) for leaf in range(200, 400)),
        (500, 500),
        (999, 200),
    ]
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 200) for node in [*range(201, 400), 999]
    ]
    assert count_rows_by(
        connected_components(spark.createDataFrame(edges, "a long, b long")), "*"
    ) == Counter(expected)
