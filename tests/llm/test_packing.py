"""Test that packing preserves every document's tokens exactly and produces full sequences and balanced steps."""

import os
import random
import tracemalloc
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    count_rows_by,
    read_documents,
    create_test_df,
    edge_case_documents,
    generate_prose,
)
from tests.support import collect, group_rows
from variantry.llm import queries
from variantry.llm.packing import assemble_sequences, pack_documents, plan_steps
from variantry.llm.tokenizing import TextEncoder


def tokenizer_file(file_name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


def reference_token_ids(texts, file_name="byte_bpe_50k.json"):
    tokenizer = Tokenizer.from_file(tokenizer_file(file_name))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for text in texts
    ]


def assert_contiguous(pieces, offset_column):
    spans = sorted((piece[offset_column], piece["length"]) for piece in pieces)
    assert [offset for offset, _ in spans] == list(
        accumulate((length for _, length in spans), initial=0)
    )[:-1]
    return sum(spans[-1])


def test_sample_documents(spark, sample):
    docs = dict(read_documents(sample))
    pieces = collect(queries.sequence_packing(spark, sample.folder))
    pieces_by_doc = group_rows(pieces, "doc_id")
    assert pieces_by_doc.keys() == docs.keys()
    for doc_id, ids in zip(docs, reference_token_ids(docs.values())):
        assert assert_contiguous(pieces_by_doc[doc_id], "start") == len(ids)
        for piece in pieces_by_doc[doc_id]:
            expected_ids = np.array(ids[piece["start"] :][: piece["length"]], "<u4")
            assert (piece["ids_crc32"], piece["doc_tokens"]) == (
                zlib.crc32(expected_ids),
                len(ids),
            )
    sizes = Counter(
        assert_contiguous(sequence, "offset")
        for sequence in group_rows(pieces, "sequence_id").values()
    )
    padding = sum(
        (2048 - size) * count
        for size, count in sizes.items()
        if size not in (512, 1024)
    )
    assert (
        max(sizes) == 2048
        and sizes[1024]
        and padding < 0.005 * sum(piece["length"] for piece in pieces)
    )


def test_packs_edge_case_documents_across_shards(spark):
    docs = edge_case_documents() + [
        (doc_id, generate_prose(doc_id, 40)) for doc_id in range(50)
    ]
    pieces = pack_documents(
        create_test_df(spark, docs),
        tokenizer_file(),
        1,
        (64, 128),
        256,
        shard_bytes=100_000,
    )
    sequences = assemble_sequences(pieces).collect()
    assert all(
        len(row.ids) == 4 * sum(row.lengths) <= 4 * row.context_size
        for row in sequences
    )
    token_counts = Counter(
        np.frombuffer(b"".join(row.ids for row in sequences), "<u4").tolist()
    )
    assert token_counts == Counter(
        token for ids in reference_token_ids(text for _, text in docs) for token in ids
    )
    reordered = pack_documents(
        create_test_df(spark, docs[::-1]),
        tokenizer_file(),
        1,
        (64, 128),
        256,
        shard_bytes=100_000,
    )
    assert count_rows_by(pieces, "doc_id", "start", "sequence_id") == count_rows_by(
        reordered, "doc_id", "start", "sequence_id"
    )


def test_shard_skewed_by_duplicate_rows_is_packed_in_chunks(spark):
    pieces = collect(
        pack_documents(
            create_test_df(spark, [(1, "ab " * 999)] * 400),
            tokenizer_file(),
            1,
            shard_bytes=1000,
        )
    )
    assert (
        sum(
            assert_contiguous(sequence, "offset")
            for sequence in group_rows(pieces, "sequence_id").values()
        )
        == 400 * 1001
    )


@pytest.mark.parametrize(
    "lengths",
    [
        [1],
        [2048],
        [2049],
        [1100] * 99,
        [3] * 9999,
        [513] * 200,
        [int(random.Random(seed).lognormvariate(6, 1.2)) + 1 for seed in range(3000)],
    ],
)
def test_steps_are_full_and_balanced_by_cost(lengths):
    steps = plan_steps(lengths, (512, 1024, 2048), 8192)
    pieces = [
        piece._asdict() for step in steps for window in step.windows for piece in window
    ]
    assert [
        assert_contiguous(group, "start")
        for _, group in sorted(group_rows(pieces, "document").items())
    ] == lengths
    padding = [
        step.context_size - sum(piece.length for piece in window)
        for step in steps
        for window in step.windows
    ]
    assert min(padding) >= 0 and sum(map(bool, padding)) <= 1
    assert sum(step.context_size * len(step.windows) != 8192 for step in steps) <= 1
    for size in (512, 1024, 2048):
        windows = [
            window
            for step in steps
            if step.context_size == size
            for window in step.windows
        ]
        costs = [sum(piece.length**2 for piece in window) for window in windows]
        assert costs == sorted(costs, reverse=True)


def test_fills_long_window_with_unsplit_short_document():
    steps = plan_steps([1500, 548, 1024, 1024], (1024, 2048), 2048)
    layout = [
        (
            step.context_size,
            [[piece.length for piece in window] for window in step.windows],
        )
        for step in steps
    ]
    assert layout == [(2048, [[1500, 548]]), (1024, [[1024], [1024]])]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_batch_encoding_matches_reference_tokenizer(name):
    rng = random.Random(0)
    parts = [*"   \n\t\r\x1c\x00\u00a0\u0085\u2003\u3000.,!'1é×÷ÿ漢🙂aZ@[", "'s", "'ll"]
    parts += ["the", "aaaa", "tion" * 9, "<|endoftext|>", "e\u0301"]
    encoder = TextEncoder(Path(tokenizer_file(name)).read_text())
    for _ in range(3):
        texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(2000)]
        ids, offsets = encoder.encode(pa.array(texts, pa.binary()), 1)
        assert [
            part.tolist() for part in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(texts, name)
    assert encoder.encode(pa.array([b"", b""]), 1)[0].tolist() == [1, 1]


def test_encodes_many_distinct_words_with_bounded_memory():
    texts = [generate_prose(seed, 1000) for seed in range(800)]
    encoder = TextEncoder(Path(tokenizer_file()).read_text())
    text_array = pa.array(texts, pa.binary())
    tracemalloc.start()
    ids, offsets = encoder.encode(text_array, 1)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert [
        part.tolist() for part in np.split(ids, offsets[1:-1])
    ] == reference_token_ids(texts)
    assert peak_bytes < 3 * ids.nbytes
