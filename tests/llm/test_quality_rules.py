"""Test text quality signals against a pure Python reference, and the label model on votes of known accuracy."""

import random
import re
from collections import Counter

import pytest

from tests.llm.support import (
    count_rows_by,
    read_documents,
    create_test_df,
    edge_case_documents,
    generate_prose,
)
from variantry.llm import queries
from variantry.llm.quality_rules import fit_label_model, evaluate_quality

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_signals(doc_id, text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\x0b\x0c")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        n_repeated,
        len(words) < 20 or 100 * n_repeated > 30 * len(words),
    )


def test_sample_documents_match_reference_and_labels(spark, sample):
    rows = queries.quality_rules(spark, sample.folder).collect()
    assert Counter(tuple(row)[: len(BASE_COLUMNS)] for row in rows) == Counter(
        reference_signals(*doc) for doc in read_documents(sample)
    )
    assert not any(row.kept and row.base_failed for row in rows)
    labels = {
        row["doc_id"]: row["quality"]
        for row in sample.rows("labels")
        if row["quality"] is not None
    }
    is_correct = [
        row.kept == labels[row.doc_id]
        for row in rows
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_edge_case_documents_match_reference(spark):
    docs = edge_case_documents() + [
        (1, "a " * 9),
        (2, "a " * 8),
        (3, "x\n\n \nx\n \nx \n<#>"),
    ]
    docs += [(4, f"{generate_prose(4, 9)}\n" * 3000)]
    assert count_rows_by(
        evaluate_quality(create_test_df(spark, docs)), *BASE_COLUMNS
    ) == Counter(reference_signals(*doc) for doc in docs)


def test_single_negative_vote_does_not_reject_document(spark):
    clean_docs = [(i, generate_prose(i, 120)) for i in range(60)]
    unpunctuated_docs = [
        (100 + i, generate_prose(i, 120).replace(".", "")) for i in range(10)
    ]
    noisy_docs = [
        (200 + i, generate_prose(i, 120).upper().replace(" ", "### "))
        for i in range(15)
    ]
    rows = evaluate_quality(
        create_test_df(spark, clean_docs + unpunctuated_docs + noisy_docs)
    ).collect()
    assert all(-1 in row.votes for row in rows if row.doc_id >= 100)
    assert {row.doc_id for row in rows if row.kept} == dict(
        clean_docs + unpunctuated_docs
    ).keys()


def test_accuracies_are_recovered_without_labels(spark):
    rng = random.Random(0)
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.6]
    true_labels = [1 if rng.random() < 0.7 else -1 for _ in range(20_000)]
    votes = [
        (
            [
                (
                    0
                    if rng.random() < 0.2
                    else label if rng.random() < accuracy else -label
                )
                for accuracy in accuracies
            ],
        )
        for label in true_labels
    ]
    model = fit_label_model(
        spark.createDataFrame(votes, "votes array<int>"), len(accuracies)
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert [*model.accuracy_on_good, *model.accuracy_on_bad] == pytest.approx(
        2 * accuracies, abs=0.03
    )
