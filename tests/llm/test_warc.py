"""Test WARC archives by reading them through the index and by scanning them with a standalone parser."""

import gzip
import hashlib
import re
from collections import Counter

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.llm.support import count_rows_by, create_test_df, generate_prose
from variantry.llm import queries
from variantry.llm.warc import coalesce_ranges, read_pages, write_archives

COPY = "é" * 500
LONG = generate_prose("long", 200_000)
# Synthetic WARC header, injected into a URL and a payload to mimic a record boundary.
FORGED_RECORD = "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n"
PAGES = [
    (1, "http://a.example/", COPY, 3),
    (1, "http://a.example/", COPY, 3),
    (None, "http://n.example/", COPY, 3),
    (2, None, COPY, 3),
    (3, "http://c.example/", COPY, None),
    (3, "http://tie.example/", COPY, None),
    (4, "http://d.example/", "x" * 999, None),
    (5, "", "x" * 999, None),
    (6, f"http://e.example/{FORGED_RECORD}", FORGED_RECORD, None),
    (7, "http://f.example/", None, None),
    (None, None, "", None),
    *(
        (page_id, f"http://hot.example/{page_id}", LONG, 30)
        for page_id in range(10, 30)
    ),
    (30, "u", LONG, None),
]


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory):
    warc_dir = tmp_path_factory.mktemp("warc")
    pages_df = create_test_df(
        spark, [page[:3] for page in PAGES], "page_id long, url string, html string"
    )
    return write_archives(pages_df, str(warc_dir), archive_bytes=1500), warc_dir


def test_round_trip_of_sample_pages(spark, sample):
    payloads = {
        page["page_id"]: (page["html"] or "").encode() for page in sample.rows("pages")
    }
    canonical_ids = {
        payload: page_id
        for page_id, payload in sorted(payloads.items())
        if len(payload) >= 1000
    }
    assert count_rows_by(queries.warc_round_trip(spark, sample.folder), "*") == Counter(
        (page_id, len(payload), hashlib.sha1(payload).hexdigest())
        + (
            ("response", None)
            if canonical_ids.get(payload, page_id) == page_id
            else ("revisit", canonical_ids[payload])
        )
        for page_id, payload in payloads.items()
    )


def test_round_trip_of_edge_case_pages(archived):
    index_df, warc_dir = archived
    pages_df = read_pages(index_df, str(warc_dir))
    assert count_rows_by(
        pages_df, "page_id", "url", "string(payload)", "refers_to", "record_type"
    ) == Counter(
        (page_id, url, html or "", refers_to, "revisit" if refers_to else "response")
        for page_id, url, html, refers_to in PAGES
    )


def test_revisit_resolves_when_response_is_filtered_out(archived):
    index_df, warc_dir = archived
    pages_df = read_pages(
        index_df.filter("page_id IN (2, 5)"), str(warc_dir), max_gap_bytes=0
    )
    assert count_rows_by(pages_df, "page_id", "string(payload)") == Counter(
        [(2, COPY), (5, "x" * 999)]
    )


def test_archives_use_standard_warc_format(archived):
    record_type_counts = Counter()
    for archive in (archived[1] / "archives").iterdir():
        remaining = gzip.decompress(archive.read_bytes())
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            content_length = int(re.search(rb"\r\nContent-Length: (\d+)", header)[1])
            assert remaining[content_length : content_length + 4] == b"\r\n\r\n"
            record_type_counts[
                re.match(rb"WARC/1.1\r\nWARC-Type: (\w+)", header)[1].decode()
            ] += 1
            remaining = remaining[content_length + 4 :]
    assert record_type_counts == {"revisit": 24, "response": 8}


def test_index_digest_mismatch_raises(archived):
    index_df, warc_dir = archived
    with pytest.raises(PythonException, match="does not hold the indexed record"):
        read_pages(
            index_df.filter("page_id = 4").withColumn("payload_digest", F.lit("00")),
            str(warc_dir),
        ).collect()


def test_coalesce_ranges_respects_gap_and_size_limits():
    entries = [
        {"offset": offset, "length": 10, "payload_bytes": 0}
        for offset in (0, 10, 25, 100, 110, 120, 130, 140)
    ]
    groups = coalesce_ranges(entries, max_gap_bytes=5, max_bytes=40)
    assert [[entry["offset"] for entry in group] for group in groups] == [
        [0, 10, 25],
        [100, 110, 120, 130],
        [140],
    ]
