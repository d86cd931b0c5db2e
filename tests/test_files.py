"""Tests for ingesting delivered files from a table and from folders."""

import os
import re
import tracemalloc
from collections import Counter
from unittest.mock import Mock

import pytest

from tests.brute_force import files as brute
from tests.facts import CELLS, MISSING_MARKERS, SYNONYMS
from tests.odd_tables import HEADER_LINE, VALID_CSV_LINE
from tests.support import (
    assert_rows_equal,
    collect,
    write_csv_files,
    group_rows,
    settings,
)
from variantry.operators import ingestion
from variantry.plans.folder_jobs import ingest_folder
from variantry.queries import files, quality
from variantry.sources import listed_files
from variantry.sources.csv_folders import (
    CSV_BLOCK_BYTES,
    list_deliveries,
    read_deliveries,
)
from variantry.sources.store import Store


def test_file_statuses(spark, tables):
    assert_rows_equal(
        files.check_csv_files(spark, tables.folder), brute.checked_files(tables)
    )


def test_normalizes_headers(spark, tables):
    expected = [
        {
            "file_id": file["file_id"],
            "column_no": column_no,
            "raw_header": raw_header,
            "canonical_name": name,
            "is_required": name in {*SYNONYMS.values(), "cashback"},
            "collides": file["names"].count(name) > 1,
        }
        for file in brute.checked_files(tables)
        for column_no, (raw_header, name) in enumerate(
            zip(file["header"], file["names"]), 1
        )
    ]
    assert_rows_equal(files.normalize_headers(spark, tables.folder), expected)


def test_file_profiles(spark, tables):
    patterns = {
        "empty": "(?!)",
        "integer": "-?[0-9]+",
        "money": brute.MONEY_PATTERN,
        "text": "(?s).*",
    }
    expected = []
    for file in (file for file in brute.checked_files(tables) if file["n_records"]):
        for column_no, (raw_header, *cells) in enumerate(
            zip(file["header"], *file["records"]), 1
        ):
            non_null = [cell for cell in cells if cell is not None]
            matching_types = [
                dtype
                for dtype, pattern in patterns.items()
                if all(re.fullmatch(pattern, cell) for cell in non_null)
            ]
            expected.append(
                {
                    "file_id": file["file_id"],
                    "column_no": column_no,
                    "raw_header": raw_header,
                    "n_rows": len(cells),
                    "n_filled": len(non_null),
                    "n_distinct": len(set(non_null)),
                    "apparent_type": matching_types[0],
                }
            )
    assert_rows_equal(files.profile_csv_files(spark, tables.folder), expected)


def test_derives_experiment_names_from_file_names(spark, tables):
    entries = [
        entry | brute.build_labels(entry["file_name"])
        for entry in tables.rows("experiment_catalog")
    ]
    report_file_groups = group_rows(entries, "folder_id", "report_file").values()
    expected = [
        entry | {"collides": len(group) > 1}
        for group in report_file_groups
        for entry in group
    ]
    assert_rows_equal(files.derive_experiment_names(spark, tables.folder), expected)


def test_approximate_distinct_counts_are_within_tolerance(spark, tables):
    rows = [
        {
            column: None if row[column] in MISSING_MARKERS else row[column]
            for column in CELLS
        }
        for row in tables.rows("experiment_rows")
    ]
    rows_by_scope = {("all", None): rows} | {
        ("partner", name): group for name, group in group_rows(rows, "partner").items()
    }
    result = collect(quality.approx_distinct_profile(spark, tables.folder))
    assert (
        len(result)
        == len(group_rows(result, "coverage", "partner", "column_name"))
        == 6 * len(rows_by_scope)
    )
    for estimate in result:
        value_counts = Counter(
            row[estimate["column_name"]]
            for row in rows_by_scope[estimate["coverage"], estimate["partner"]]
        )
        del value_counts[None]
        assert estimate["n_filled"] == value_counts.total()
        assert estimate["approx_distinct"] == pytest.approx(len(value_counts), rel=0.04)


def test_ingest_folder_loads_valid_files_and_quarantines_invalid_files(
    spark, tables, tmp_path
):
    write_csv_files(tmp_path / "in", tables.rows("csv_files"))
    ingested_df = ingest_folder(spark, str(tmp_path / "in"), str(tmp_path / "out"))

    checked_files = brute.checked_files(tables)
    store = Store(spark, str(tmp_path / "out"))
    assert_rows_equal(
        ingested_df,
        [row for file in checked_files for row in brute.canonical_rows(file)],
    )
    assert store.read("canonical_rows").count() == ingested_df.count()
    quarantined_df = store.read("quarantined_files").select(
        "file_id", "folder_id", "file_name", "status", "absent_columns", "n_records"
    )
    assert_rows_equal(
        quarantined_df, [file for file in checked_files if file["status"] != "ok"]
    )


def test_missing_path_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        ingest_folder(spark, str(tmp_path / "nowhere"), str(tmp_path / "out"))


def test_lists_files_in_unpartitioned_folders(spark, tmp_path):
    for relative_path in ("top.csv", "team/a.csv", "team/b.csv", "team/x/y/z/deep.csv"):
        (tmp_path / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / relative_path).touch()
        os.utime(tmp_path / relative_path, (0, 1_700_000_000))
    listing = collect(
        list_deliveries(spark, f"{tmp_path}/").selectExpr(
            "*", "unix_seconds(modified_at) AS seconds"
        )
    )
    assert sorted((row["folder"], row["file_name"]) for row in listing) == [
        ("", "top.csv"),
        ("team", "a.csv"),
        ("team", "b.csv"),
        ("team/x/y/z", "deep.csv"),
    ]
    assert (
        len(group_rows(listing, "file_id")),
        len(group_rows(listing, "folder_id")),
    ) == (4, 3)
    assert {row["seconds"] for row in listing} == {1_700_000_000}


def test_large_file_is_read_in_blocks_and_rejected_if_any_block_is_unreadable(
    spark, tiny_limits, tmp_path
):
    csv_bytes = "\n".join([HEADER_LINE, *[VALID_CSV_LINE] * 50]).encode()
    (tmp_path / "good.csv").write_bytes(csv_bytes)
    # Deliberately corrupt the file with an invalid UTF-8 byte.
    (tmp_path / "bad.csv").write_bytes(csv_bytes + b"\xff")
    parsed_df = read_deliveries(list_deliveries(spark, str(tmp_path)))
    statuses_df = ingestion.get_file_statuses(parsed_df).select(
        "file_name", "status", "n_records"
    )
    assert sorted(statuses_df.collect()) == [
        ("bad.csv", "empty", 0),
        ("good.csv", "ok", 50),
    ]
    assert parsed_df.selectExpr("max(size(records))").first()[0] <= 3


def collect_file_statuses(parsed_df):
    statuses = ingestion.get_file_statuses(parsed_df).collect()
    return {row.file_name: (row.status, row.problem, row.n_records) for row in statuses}


@pytest.mark.parametrize("block_bytes", ["200", "1000000"])
def test_file_is_read_as_listed_or_rejected_with_reason(spark, tmp_path, block_bytes):
    text = "\n".join([HEADER_LINE, *[VALID_CSV_LINE] * 50])
    for name in (
        "good +%20[1].csv",
        "_hidden.csv",
        "grown.csv",
        "shrunk.csv",
        "replaced.csv",
        "gone.csv",
    ):
        (tmp_path / name).write_text(text, encoding="utf-8")
    # Deliberately invalid inputs: content and a file name in a legacy encoding, and a dangling symlink.
    (tmp_path / "windows.csv").write_text(text, encoding="cp1252")
    (tmp_path / os.fsdecode(b"promo\xe7\xe3o.csv")).write_text(text, encoding="utf-8")
    (tmp_path / "dangling.csv").symlink_to(tmp_path / "nowhere")
    listing_df = list_deliveries(spark, str(tmp_path))

    (tmp_path / "grown.csv").write_text(
        text + f"\n{VALID_CSV_LINE}" * 50, encoding="utf-8"
    )
    (tmp_path / "shrunk.csv").write_text(
        f"{HEADER_LINE}\n{VALID_CSV_LINE}", encoding="utf-8"
    )
    (tmp_path / "replaced.csv").write_text(text.replace(",A,", ",B,"), encoding="utf-8")
    (tmp_path / "gone.csv").unlink()
    with settings(
        spark,
        {CSV_BLOCK_BYTES: block_bytes, "spark.sql.files.maxPartitionBytes": "1500"},
    ):
        assert collect_file_statuses(read_deliveries(listing_df)) == {
            **dict.fromkeys(["good +%20[1].csv", "_hidden.csv"], ("ok", None, 50)),
            **dict.fromkeys(
                ["grown.csv", "shrunk.csv", "replaced.csv"], ("changed", "changed", 0)
            ),
            **dict.fromkeys(["gone.csv", "dangling.csv"], ("empty", "vanished", 0)),
            "windows.csv": ("empty", "not_utf8", 0),
            r"promo\xe7\xe3o.csv": ("bad_name", "bad_name", 0),
        }


def test_permission_errors_are_recorded_and_other_errors_propagate_for_retry(
    monkeypatch,
):
    file = {"path": "file:/a.csv", "size": 1, "modified_nanos": 0, "is_folder": True}
    monkeypatch.setattr(
        listed_files,
        "file_system_of",
        Mock(side_effect=[PermissionError, PermissionError, OSError]),
    )
    assert listed_files.read_text(file) == (None, "no_permission")
    assert [
        entry["problem"] for entry in listed_files.expand(file, recursive=True)
    ] == ["no_permission"]
    with pytest.raises(OSError):
        listed_files.read_text(file)


def test_listing_flat_folder_uses_bounded_memory(tmp_path):
    for i in range(5000):
        (tmp_path / f"{i:0200}.csv").touch()
    tracemalloc.start()
    n_files = sum(
        1
        for _ in listed_files.expand(
            {"path": f"file:{tmp_path}", "is_folder": True}, recursive=False
        )
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_files == 5000 and peak_bytes < 100_000


@pytest.mark.parametrize("block_bytes", ["200", "1000000"])
def test_rejects_oversized_record_caused_by_stray_quotes(spark, tmp_path, block_bytes):
    (tmp_path / "stray.csv").write_text(
        "\n".join([HEADER_LINE, '"', *[VALID_CSV_LINE] * 99, '"', VALID_CSV_LINE]),
        encoding="utf-8",
    )
    (tmp_path / "notes.csv").write_text(
        "\n".join([HEADER_LINE, *['"a\nb\nc\nd",x'] * 99]), encoding="utf-8"
    )
    with settings(
        spark, {CSV_BLOCK_BYTES: block_bytes, ingestion.MAX_RECORD_BYTES_CONF: "500"}
    ):
        parsed_df = read_deliveries(list_deliveries(spark, str(tmp_path)))
    assert collect_file_statuses(parsed_df) == {
        "stray.csv": ("malformed", "record_too_long", None),
        "notes.csv": ("ok", None, 99),
    }
    assert parsed_df.selectExpr("max(length(array_join(records, '')))").first()[
        0
    ] <= int(block_bytes)


def test_accepts_custom_header_synonyms(spark):
    text = f"{HEADER_LINE.replace('Parceiro', 'Loja')}\n{VALID_CSV_LINE}"
    files_df = spark.createDataFrame(
        [(1, "a.csv", text)], "file_id long, file_name string, file_text string"
    )
    assert ingestion.parse_files(files_df).first().absent_columns == ["partner"]
    assert (
        ingestion.parse_files(files_df, SYNONYMS | {"loja": "partner"}).first().status
        == "ok"
    )
