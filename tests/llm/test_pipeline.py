"""Test the pipeline on synthetic cases and every corpus query on empty tables."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    assert_columns_preserved,
    create_test_df,
    edge_case_documents,
    generate_prose,
)
from variantry.llm import queries
from variantry.llm.tables import SCHEMAS
from variantry.scaling.scratch import materialize

EXPECTED_SCHEMAS = {
    queries.simhash_near_dedup: "doc_id bigint, fingerprint string, component_id bigint",
    queries.quality_rules: "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean, quality_probability double",
    queries.warc_round_trip: "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, "
    "refers_to bigint",
    queries.suffix_array_dedup: "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    queries.sequence_packing: "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, context_size bigint, step_id bigint",
    queries.benchmark_decontamination: "doc_id bigint, contaminated boolean, n_items bigint, min_distance int",
    queries.html_extraction: "page_id bigint, url string, text string, n_chars bigint",
    queries.quality_classifier: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.url_filters: "page_id bigint, host string, path string, rule string, verdict string, trust double, "
    "distrust double",
    queries.line_dedup: "doc_id bigint, text string, n_removed_lines bigint",
}
EXPECTED_SCHEMAS[corpus_pipeline.run] = (
    f"{EXPECTED_SCHEMAS[queries.sequence_packing]}, ids binary"
)


def write_tables(spark, data_dir, **tables):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).coalesce(1).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_empty_input_returns_empty_result_with_expected_schema(spark, empty, query):
    result_df = query(spark, empty)
    assert ", ".join(map(" ".join, result_df.dtypes)) == EXPECTED_SCHEMAS[query]
    assert result_df.collect() == []


def test_each_stage_drops_expected_documents(spark, tmp_path):
    benchmark_item = generate_prose("item", 30)
    footer = "\n".join(generate_prose(seed, 12) for seed in "abc")
    clean_docs = [(i, generate_prose(i, 80)) for i in range(40)]
    noisy_docs = [
        (100 + i, generate_prose(i, 80).replace(" ", "$$$ ")) for i in range(20)
    ]
    overlap_docs = [
        (200, f"{generate_prose(200, 80)}\n{footer}"),
        (201, f"{generate_prose(201, 80)}\n{footer}"),
        (202, footer),
        (203, clean_docs[0][1].replace(" ", "  ")),
        (204, f"{generate_prose(204, 80)} {benchmark_item}"),
    ]
    labels = [(doc_id, int(doc_id < 100), 0) for doc_id, _ in clean_docs + noisy_docs]
    data_dir = write_tables(
        spark, tmp_path, labels=labels, benchmark=[(1, benchmark_item)]
    )
    docs_df = create_test_df(
        spark,
        [
            (*doc, None, None, None, "own", "own", "own")
            for doc in clean_docs + noisy_docs + overlap_docs + edge_case_documents()
        ],
        f"{SCHEMAS['documents']}, score string, contaminated string, n_removed_lines string",
    )

    dropped_ids = []
    for (_, stage), stage_dropped_ids in zip(
        corpus_pipeline.STAGES, [dict(noisy_docs), [202], [203], [204]]
    ):
        input_dtypes = docs_df.dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir), "stage")
        rows = docs_df.collect()
        dropped_ids += stage_dropped_ids
        assert docs_df.dtypes == input_dtypes
        assert_columns_preserved(rows)
        assert {(row.score, row.contaminated, row.n_removed_lines) for row in rows} == {
            ("own", "own", "own")
        }
        assert dict(clean_docs + noisy_docs + overlap_docs).keys() - {
            row.doc_id for row in rows
        } == set(dropped_ids)
    assert [(row.text, row.n_chars) for row in rows if row.doc_id == 201] == [
        (generate_prose(201, 80), len(generate_prose(201, 80)))
    ]
    chunks = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).collect()
    assert {chunk.doc_id for chunk in chunks} == {row.doc_id for row in rows}


@pytest.mark.parametrize(
    "name", ["quality_classifier", "simhash_near_dedup", "benchmark_decontamination"]
)
def test_arrow_input_batch_size_is_bounded(spark, tmp_path, monkeypatch, name):
    data_dir = write_tables(
        spark, tmp_path, benchmark=[(1, generate_prose("item", 30))]
    )
    docs_df = create_test_df(
        spark, [(i, generate_prose(i, 1500)) for i in range(400)]
    ).coalesce(1)
    arrow_udf = F.arrow_udf
    map_in_arrow = type(docs_df).mapInArrow
    n_bytes, n_oversized_batches = map(spark.sparkContext.accumulator, (0, 0))

    def track_batch(batch):
        n_bytes.add(batch.nbytes)
        n_oversized_batches.add(int(batch.nbytes > 1 << 20))
        return batch

    def spy_arrow_udf(func, return_type):
        def wrapper(texts: pa.Array) -> pa.Array:
            return func(track_batch(texts))

        return arrow_udf(wrapper, return_type)

    def spy_map_in_arrow(df, func, schema):
        return map_in_arrow(df, lambda batches: func(map(track_batch, batches)), schema)

    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda return_type: lambda func: spy_arrow_udf(func, return_type),
    )
    monkeypatch.setattr(type(docs_df), "mapInArrow", spy_map_in_arrow)
    assert dict(corpus_pipeline.STAGES)[name](spark, docs_df, data_dir).count() == 400
    assert n_bytes.value > 3_000_000
    assert n_oversized_batches.value == 0
