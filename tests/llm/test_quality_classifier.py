"""Test the classifier's held-out accuracy and its invariance to row order, partitioning and batching."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    assert_columns_preserved,
    create_test_df,
    edge_case_documents,
    generate_prose,
)
from tests.support import settings as session_settings
from variantry.llm import queries
from variantry.llm.quality_classifier import (
    ClassifierSettings,
    extract_ngram_features,
    train_classifier,
)

LABELS_SCHEMA = "doc_id long, quality int"


def generate_repetitive_text(seed):
    return " ".join(word for word in generate_prose(seed, 6).split() for _ in range(10))


def test_held_out_accuracy(spark, sample):
    rows = queries.quality_classifier(spark, sample.folder).collect()
    assert len(rows) == len(sample.rows("documents"))
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    labels = {row["doc_id"]: row["quality"] for row in sample.rows("labels")}
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert sum(is_correct) >= 0.9 * len(is_correct) > 0


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    docs = [(i, generate_prose(i, 20)) for i in range(100)]
    held_out_labels = [
        (doc_id, 0) for doc_id, _ in docs if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    spark.createDataFrame(held_out_labels, LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert not queries.train_quality_model(
        create_test_df(spark, docs), str(tmp_path)
    ).weights.any()


def test_sharded_training_is_order_independent_and_handles_edge_cases(spark):
    docs = [
        (i, generate_prose(i, 60) if i % 3 else generate_repetitive_text(i))
        for i in range(90)
    ] + edge_case_documents()
    labels = [(i, int(i % 3 > 0)) for i in range(90)]
    labels += [
        (1, 1),
        (2, 0),
        (4, None),
        (5, 7),
        (None, 0),
        (900, 0),
        (906, 1),
        (907, 1),
        (5000, 0),
    ]
    settings = ClassifierSettings(
        max_examples=80, shard_examples=30, epochs=2, min_updates=300
    )
    model = train_classifier(
        create_test_df(spark, docs),
        create_test_df(spark, labels, LABELS_SCHEMA),
        settings,
    )
    reversed_model = train_classifier(
        create_test_df(spark, docs[::-1]),
        create_test_df(spark, labels[::-1], LABELS_SCHEMA),
        settings,
    )
    assert np.array_equal(model.weights, reversed_model.weights)

    rows = model.score(
        create_test_df(
            spark,
            [
                (1, generate_repetitive_text("new")),
                (0, generate_prose("new", 60)),
                *edge_case_documents(),
            ],
        )
    ).collect()
    assert_columns_preserved(rows)
    assert rows[0].score < 0.3 < rows[1].score
    blank_text_scores = {row.score for row in rows if not (row.text or "").strip()}
    assert list(blank_text_scores) == pytest.approx(
        [1 / (1 + np.exp(-model.weights[-1]))]
    )


def test_training_arrow_batch_size_is_bounded(spark, monkeypatch):
    docs_df = create_test_df(spark, [(i, generate_prose(i, 1500)) for i in range(400)])
    labels_df = create_test_df(spark, [(i, i % 2) for i in range(400)], LABELS_SCHEMA)
    map_in_arrow = type(docs_df).mapInArrow
    apply_in_arrow = type(docs_df.groupBy()).applyInArrow
    n_bytes, n_oversized_batches = map(spark.sparkContext.accumulator, (0, 0))

    def track_batch(batch):
        n_bytes.add(batch.nbytes)
        n_oversized_batches.add(int(batch.nbytes > 1 << 20))
        return batch

    def spy_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df,
            lambda batches: map(track_batch, func(map(track_batch, batches))),
            schema,
        )

    def spy_apply_in_arrow(grouped_data, func, schema):
        return apply_in_arrow(
            grouped_data, lambda group: track_batch(func(track_batch(group))), schema
        )

    monkeypatch.setattr(type(docs_df), "mapInArrow", spy_map_in_arrow)
    monkeypatch.setattr(type(docs_df.groupBy()), "applyInArrow", spy_apply_in_arrow)
    assert train_classifier(docs_df, labels_df).weights.any()
    assert n_bytes.value > 30 << 20
    assert n_oversized_batches.value == 0


def test_weights_are_unchanged_when_shard_spans_input_splits(spark):
    docs_df = create_test_df(
        spark,
        [
            (i, generate_prose(i, 60) if i % 3 else generate_repetitive_text(i))
            for i in range(900)
        ],
    )
    labels_df = create_test_df(
        spark, [(i, int(i % 3 > 0)) for i in range(900)], LABELS_SCHEMA
    )
    settings = ClassifierSettings(shard_examples=450, epochs=2, min_updates=600)
    baseline_model = train_classifier(docs_df, labels_df, settings)
    with session_settings(
        spark,
        {"parquet.block.size": "20000", "spark.sql.files.maxPartitionBytes": "50000"},
    ):
        split_model = train_classifier(docs_df, labels_df, settings)
    assert baseline_model.weights.any() and np.array_equal(
        baseline_model.weights, split_model.weights
    )


def test_features_are_independent_of_other_texts_in_batch():
    texts = [b"ab", b"ab", b"", b"cd!! ab ef", b" ", b"ef"]
    settings = ClassifierSettings()
    text_indices, features, values = extract_ngram_features(pa.array(texts), settings)
    assert np.bincount(text_indices).tolist() == [1, 1, 0, 4 + 3, 0, 1]
    for i, text in enumerate(texts):
        _, expected_features, expected_values = extract_ngram_features(
            pa.array([text]), settings
        )
        assert np.array_equal(
            features[text_indices == i], expected_features
        ) and np.array_equal(values[text_indices == i], expected_values)
