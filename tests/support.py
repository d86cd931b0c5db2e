"""Helpers for building test inputs and comparing results."""

import math
import struct
import zlib
from collections import defaultdict
from contextlib import contextmanager
from functools import cache
from itertools import groupby

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from variantry.scaling.hot_keys import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from variantry.sources.csv_folders import CSV_BLOCK_BYTES
from variantry.sources.tables import SCHEMAS

TINY_LIMITS = {MAX_GROUP_ROWS: "12", MAX_BROADCAST_BYTES: "0", CSV_BLOCK_BYTES: "97"}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


class Tables:
    """A folder of Parquet input tables that can be read as dicts or queried with DuckDB."""

    def __init__(self, folder):
        self.folder = str(folder)

    @classmethod
    def write(cls, folder, **tables):
        for table_name, rows in tables.items():
            write_rows(f"{folder}/{table_name}.parquet", table_name, rows)
        return cls(folder)

    @cache
    def rows(self, table_name):
        return pq.read_table(f"{self.folder}/{table_name}.parquet").to_pylist()

    @cache
    def sql(self, query):
        connection = duckdb.connect()
        for table_name in SCHEMAS:
            if table_name in query:
                connection.execute(
                    f"CREATE VIEW {table_name} AS FROM '{self.folder}/{table_name}.parquet'"
                )
        result = connection.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def write_rows(path, table_name, rows):
    """Write dicts to a single Parquet file using the schema of the input table ``table_name``."""
    fields = [
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[table_name].split(","))
    ]
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(fields)), path)


def write_csv_files(folder, files):
    """Write ``csv_files`` rows to disk in the partitioned directory layout used by a delivery service."""
    for file in files:
        micros = int(file["modified_at"].timestamp()) * 1_000_000
        partition_dir = (
            folder
            / f"folder_id={file['folder_id']}"
            / f"file_id={file['file_id']}"
            / f"modified_at={micros}"
        )
        partition_dir.mkdir(parents=True)
        (partition_dir / file["file_name"]).write_bytes(
            b"\xff" if file["file_text"] is None else file["file_text"].encode()
        )


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def collect(df):
    """Collect a DataFrame as a list of dicts."""
    return [row.asDict(recursive=True) for row in df.collect()]


def group_rows(rows, *columns):
    """Group rows into lists keyed by a column value, or by a tuple of values for multiple columns."""
    groups = defaultdict(list)
    for row in rows:
        groups[
            (
                row[columns[0]]
                if len(columns) == 1
                else tuple(row[column] for column in columns)
            )
        ].append(row)
    return groups


def assert_rows_equal(result, expected):
    """Assert that a DataFrame or list equals ``expected``, ignoring row order and columns not in ``result``."""
    actual, expected = result if isinstance(result, list) else collect(result), list(
        expected
    )
    assert expected, "a comparison with no rows proves nothing"
    assert len(actual) == len(expected)
    expected = [{column: row[column] for column in actual[0]} for row in expected]
    float_columns = {
        column
        for row in actual
        for column, value in row.items()
        if isinstance(value, float)
    }

    def sort_key(row):
        return repr(
            [value for column, value in row.items() if column not in float_columns]
        )

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        mismatches = {
            col: (actual_row[col], expected_row[col])
            for col in actual_row
            if not _values_match(actual_row[col], expected_row[col])
        }
        assert not mismatches, f"(actual, expected) {mismatches} in {actual_row}"


def _values_match(actual, expected):
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_in_order(text, substrings):
    """Assert that ``substrings`` occur in ``text`` in the given order."""
    for substring in substrings:
        assert substring in text
        text = text[text.index(substring) + len(substring) :]


def measure_bar_heights(png_bytes):
    """Return the pixel heights of a PNG chart's visible bars, left to right; negative below the zero line."""
    _, height = struct.unpack(">II", png_bytes[16:24])
    scanlines = np.frombuffer(
        zlib.decompress(png_bytes[png_bytes.index(b"IDAT") + 4 :]), np.uint8
    ).reshape(height, -1)[:, 1:]
    pixels = (scanlines[:, :, None] >> np.uint8([6, 4, 2, 0]) & 3).reshape(height, -1)
    baseline_y = (pixels == 3).any(axis=1).argmax()
    column_heights = (pixels[:baseline_y] == 2).sum(axis=0) - (
        pixels[baseline_y:] == 2
    ).sum(axis=0)
    return [
        bar_height for bar_height, _ in groupby(column_heights.tolist()) if bar_height
    ]
