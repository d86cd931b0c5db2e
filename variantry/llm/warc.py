"""Indexed WARC archives that support reading selected records without a full scan.

Each record is its own gzip member (WARC 1.1, ISO 28500). The writer stores the archive, offset, length, URL and
digest of every record in an index table. Readers filter the index, and the selected rows are sorted by offset and
coalesced into a few large byte-range reads.
"""

import base64
import hashlib
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from variantry.llm.buffers import split_batches
from variantry.llm.rows import enrich_rows, utf8_bytes, row_key
from variantry.scaling.hot_keys import task_count
from variantry.scaling.scratch import materialize
from variantry.sources import hadoop_paths
from variantry.sources.task_files import file_system_of, get_filesystem_path

INDEX_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, "
    "archive string, offset long, length long"
)
_RECORD_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload binary"
_READ_SCHEMA = f"{_RECORD_SCHEMA}, asked_by long"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 1
# Size of the archive byte range assigned to one task, and the payload size limit for a single read.
_MAX_READ_BYTES = 8 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per page under ``folder``, which must not already have an index, and return the new index.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a ``response``, and the rest
    as ``revisit`` records whose ``refers_to`` points to it. Rows tied for the largest id are all responses, and a
    null id sorts lowest. A null URL stays null in the index. Other columns of ``pages`` are ignored.

    Task failures and retries are safe: an archive is renamed to its content-based name only once it is complete,
    and the index lists only archives from successful tasks.
    """
    spark = pages.sparkSession
    root = hadoop_paths.qualify(spark, folder)
    hadoop_paths.make_folder(spark, f"{root}/archives")
    key = row_key("page_id", "text")
    payloads = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        utf8_bytes("html").alias("text"),
    )
    large_payloads = payloads.filter(F.length("text") >= min_revisit_bytes)
    digests = materialize(
        large_payloads.select(
            key, "page_id", F.unhex(F.sha2("text", 256)).alias("digest")
        ),
        "digests",
    )
    digest_groups = digests.groupBy("digest").agg(
        F.max("page_id").alias("refers_to"), F.count("*").alias("n_pages")
    )
    originals = materialize(digest_groups.filter("n_pages > 1"), "originals")
    revisits = (
        digests.join(originals, "digest")
        .filter("NOT page_id <=> refers_to")
        .select("key", "refers_to")
    )
    enriched = enrich_rows(
        payloads,
        revisits.distinct(),
        lambda revisit: {"refers_to": revisit["refers_to"]},
        key,
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_partition, root=root, date=date, archive_bytes=archive_bytes
    )
    enriched.mapInArrow(write_partition, INDEX_SCHEMA).write.parquet(f"{root}/index")
    return read_index(spark, root)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index that :func:`write_archives` wrote to ``folder``."""
    return spark.read.schema(INDEX_SCHEMA).parquet(
        hadoop_paths.escape_glob(f"{folder}/index")
    )


def read_pages(
    index_rows: DataFrame, folder: str, max_gap_bytes: int = 1 << 16
) -> DataFrame:
    """Read the records for ``index_rows``, resolving each revisit to the payload it refers to.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_digest`` and ``payload``. Ranges at most
    ``max_gap_bytes`` apart are coalesced into one read. Only index rows are shuffled, never payloads, and revisits
    of the same response are salted to avoid skew. Raises an error if a record does not match its index row.
    """
    spark = index_rows.sparkSession
    read_records = partial(
        _read_records,
        root=hadoop_paths.qualify(spark, folder),
        max_gap_bytes=max_gap_bytes,
    )
    unsalted = index_rows.withColumn("salt", F.lit(0))
    responses = read_records(unsalted.filter("record_type = 'response'")).drop(
        "asked_by"
    )
    revisits = read_records(unsalted.filter("record_type = 'revisit'")).select(
        "page_id", "url", "refers_to", "payload_digest"
    )
    revisits = materialize(revisits, "revisits")

    join_keys = ["refers_to", "payload_digest"]
    locations = (
        read_index(spark, folder)
        .filter("record_type = 'response'")
        .selectExpr(
            "page_id AS refers_to",
            "payload_digest",
            "struct(archive, offset, length, payload_bytes) AS place",
        )
    )
    referenced = locations.join(revisits.groupBy(*join_keys).count(), join_keys)
    targets = materialize(
        referenced.groupBy(*join_keys, "count").agg(F.min("place").alias("place")),
        "revisited",
    )
    salt = f"pmod(xxhash64(page_id, url), 1 + count * place.payload_bytes DIV {_MAX_READ_BYTES})"
    resolved_revisits = read_records(
        revisits.join(targets, join_keys).selectExpr("*", "place.*", f"{salt} AS salt")
    )
    return responses.unionByName(
        resolved_revisits.selectExpr(
            "asked_by AS page_id",
            "url",
            "'revisit' AS record_type",
            "page_id AS refers_to",
            "payload_digest",
            "payload",
        )
    )


def coalesce_ranges(
    entries: Iterable[dict], max_gap_bytes: int, max_bytes: int
) -> Iterator[list[dict]]:
    """Group one archive's offset-sorted index rows so that each group can be fetched in one bounded read."""
    group, n_bytes = [], 0
    for entry in entries:
        gap = (
            entry["offset"] - group[-1]["offset"] - group[-1]["length"] if group else 0
        )
        if gap > max_gap_bytes or n_bytes >= max_bytes:
            yield group
            group, n_bytes = [], 0
        n_bytes += (max(gap, 0) if group else 0) + max(
            entry["length"], entry["payload_bytes"]
        )
        group.append(entry)
    if group:
        yield group


def _write_partition(
    batches: Iterator[pa.RecordBatch], root: str, date: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    file_system = file_system_of(root)
    folder = posixpath.join(get_filesystem_path(root), "archives")
    pages = (page for batch in split_batches(batches) for page in batch.to_pylist())
    for first_page in pages:
        temp_path, entries, content_hash = (
            f"{folder}/.{uuid.uuid4().hex}.open",
            [],
            hashlib.sha1(),
        )
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as archive:
            for page in chain([first_page], pages):
                record, entry = _format_record(page, date)
                member = zlib.compress(record, _COMPRESSION_LEVEL, _GZIP_WBITS)
                entries.append(
                    entry | {"offset": archive.tell(), "length": len(member)}
                )
                archive.write(member)
                content_hash.update(member)
                if archive.tell() >= archive_bytes:
                    break
        archive_name = f"part-{TaskContext.get().partitionId():05}-{content_hash.hexdigest()[:20]}.warc.gz"
        file_system.move(temp_path, f"{folder}/{archive_name}")
        yield _to_record_batch(
            [entry | {"archive": archive_name} for entry in entries], INDEX_SCHEMA
        )


def _format_record(page: dict, date: str) -> tuple[bytes, dict]:
    """Return the WARC record for ``page`` and its index entry, without the archive, offset and length."""
    payload = page.pop("text")
    refers_to = page["refers_to"]
    digest = hashlib.sha1(payload).digest()
    is_revisit = refers_to is not None
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode()
    block = http_header + _HEADER_TERMINATOR + (b"" if is_revisit else payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]",
            lambda match: quote(match[0]),
            page["url"] or "about:blank",
        ),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(refers_to, digest) if is_revisit else None,
        "Page-ID": page["page_id"],
        "Refers-To-Page-ID": refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    warc_header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    entry = page | {
        "record_type": fields["WARC-Type"],
        "payload_digest": digest.hex(),
        "payload_bytes": len(payload),
    }
    return warc_header.encode() + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR, entry


def _record_id(page_id: int | None, digest: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{digest.hex()}').urn}>"


def _read_records(entries: DataFrame, root: str, max_gap_bytes: int) -> DataFrame:
    """Read the record each entry points to, adding the entry's ``url`` and its ``page_id`` as ``asked_by``."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system = file_system_of(root)
        rows = (entry for batch in batches for entry in batch.to_pylist())
        for archive_name, archive_entries in groupby(rows, itemgetter("archive")):
            with file_system.open_input_file(
                posixpath.join(get_filesystem_path(root), "archives", archive_name)
            ) as archive:
                for group in coalesce_ranges(
                    archive_entries, max_gap_bytes, _MAX_READ_BYTES
                ):
                    start = group[0]["offset"]
                    data = memoryview(
                        archive.read_at(
                            group[-1]["offset"] + group[-1]["length"] - start, start
                        )
                    )
                    members = (
                        data[entry["offset"] - start :][: entry["length"]]
                        for entry in group
                    )
                    yield _to_record_batch(
                        list(map(_parse_record, members, group)), _READ_SCHEMA
                    )

    offset_bucket = F.expr(f"offset DIV {_MAX_READ_BYTES}")
    repartitioned = entries.repartition(
        task_count(entries.sparkSession), "archive", offset_bucket, "salt"
    )
    projected = repartitioned.select(
        "page_id",
        "url",
        "payload_digest",
        "payload_bytes",
        "archive",
        "offset",
        "length",
    )
    return projected.sortWithinPartitions("archive", "offset").mapInArrow(
        read_partition, _READ_SCHEMA
    )


def _parse_record(member: memoryview, entry: dict) -> dict:
    warc_header, _, rest = zlib.decompress(member, _GZIP_WBITS).partition(
        _HEADER_TERMINATOR
    )
    fields = dict(
        line.split(": ", 1) for line in warc_header.decode().split("\r\n")[1:]
    )
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    if digest != entry["payload_digest"]:
        raise ValueError(
            f"{entry['archive']} does not hold the indexed record at offset {entry['offset']}."
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "url": entry["url"],
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to,
        "payload_digest": digest,
        "payload": rest[: int(fields["Content-Length"])].partition(_HEADER_TERMINATOR)[
            2
        ],
        "asked_by": entry["page_id"],
    }


def _to_record_batch(rows: list[dict], schema: str) -> pa.RecordBatch:
    arrow_types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [
        (name, arrow_types[type_name])
        for name, type_name in map(str.split, schema.split(","))
    ]
    return pa.RecordBatch.from_pylist(rows, pa.schema(fields))
