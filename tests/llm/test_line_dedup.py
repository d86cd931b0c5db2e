"""Test line window deduplication against a sequential, single-pass reference implementation."""

import random
from collections import Counter

from tests.llm.support import (
    assert_columns_preserved,
    count_rows_by,
    read_documents,
    create_test_df,
    edge_case_documents,
)
from variantry.llm import queries
from variantry.llm.line_dedup import remove_repeated_lines


def reference_dedup(docs):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(docs), key=lambda doc: (doc[0] is None, doc[0] or 0)
    ):
        lines = (text or "").split("\n")
        non_blank = [
            (index, stripped)
            for index, line in enumerate(lines)
            if (stripped := line.strip(" \t\r\x0b\x0c"))
        ]
        removed = set()
        for window in zip(non_blank, non_blank[1:], non_blank[2:]):
            indices, window_key = zip(*window)
            removed.update(
                range(indices[0], indices[-1] + 1) if window_key in seen else ()
            )
            seen.add(window_key)
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
        results[doc_id, text] = (doc_id, text and deduped_text, len(removed))
    return Counter(results[doc] for doc in docs)


def test_sample_documents(spark, sample):
    assert count_rows_by(
        queries.line_dedup(spark, sample.folder), "*"
    ) == reference_dedup(read_documents(sample))


def test_handles_edge_cases_and_high_frequency_windows(spark, tiny_limits):
    rng = random.Random(0)
    lines = ["a", "b", "c", "d", "e", " a\r", "", " "]
    docs = edge_case_documents() + [
        (doc_id, "\n".join(rng.choices(lines, k=doc_id % 20))) for doc_id in range(200)
    ]
    docs += [
        (300, "x\ny\nz"),
        (300, "x\ny\nz"),
        (None, "x\ny\nz\n"),
        (301, "x\ny"),
        (302, "z"),
        (303, "q\n" * 50_000),
    ]
    rows = remove_repeated_lines(create_test_df(spark, docs)).collect()
    assert_columns_preserved(rows)
    assert Counter(
        (row.doc_id, row.text, row.n_removed_lines) for row in rows
    ) == reference_dedup(docs)


def test_overlapping_windows_merge_into_one_span(spark):
    rows = remove_repeated_lines(
        create_test_df(
            spark, [(2, "new\na\nb\n\nc\nd\nend\nb\nc\nd"), (1, "a\nb\nc\nd")]
        )
    ).collect()
    assert {
        row.doc_id: (row.text, [tuple(span) for span in row.removed_lines])
        for row in rows
    } == {
        1: ("a\nb\nc\nd", []),
        2: ("new\nend", [(1, 6), (7, 10)]),
    }
