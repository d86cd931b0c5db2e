"""Distributed listing and reading of experiment files of any size.

Every file under the input directory is a *delivery*. By default, ``folder_id`` is derived from its subdirectory and
``file_id`` from its path, size and modification time. A delivery service that keeps every version of a file can
instead supply both IDs, and the modification time in microseconds, as Hive-style partition directories::

    input/folder_id=12/file_id=3051/modified_at=1710290327000000/cupom_0042_parceiroA.csv

Every delivery must get a status, but Spark's file sources skip empty files and names that start with '_' or '.',
fail on a ':', and hold the listing on the driver. Executor tasks therefore list directories and read small files
directly. Large files are split by Spark's text source.

A file is accepted only if it still matches its listing. Otherwise ``problem`` records why; other files are unaffected.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial, reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from variantry.functions.headers import SYNONYMS
from variantry.functions.names import has_csv_suffix
from variantry.operators import ingestion
from variantry.scaling.batches import BATCH_BYTES, iter_slices
from variantry.scaling.hot_keys import join_lookup, task_count
from variantry.scaling.scratch import materialize
from variantry.sources import hadoop_paths, listed_files

# Files larger than this session setting are read in blocks by multiple tasks.
CSV_BLOCK_BYTES = "spark.variantry.csvBlockBytes"

DELIVERY_SCHEMA = (
    "file_id bigint, folder_id bigint, folder string, file_name string, modified_at timestamp, "
    "path string, size bigint, modified_nanos bigint, problem string"
)
# Columns that identify a delivery version. At least one differs when a modified file is listed again.
DELIVERY_VERSION = ("file_id", "modified_nanos", "size")

_PATHS_PER_SCAN = 10_000
_TYPICAL_LINE_BYTES = 48
_ENTRY_SCHEMA = (
    "path string, is_folder boolean, size bigint, modified_nanos bigint, problem string"
)
_PARTITION_DIR_PATTERN = r"(?<![^/])(?:file_id|modified_at)=-?[0-9]+/"
_SKIPPED_BY_SPARK = r"/[_.][^/]*\z|/.*:"


def list_deliveries(spark: SparkSession, input_path: str) -> DataFrame:
    """Return one ``DELIVERY_SCHEMA`` row per file or unreadable directory at or under ``input_path``.

    Raises:
        FileNotFoundError: if ``input_path`` does not exist.
    """
    if not hadoop_paths.exists(spark, input_path):
        raise FileNotFoundError(f"No such file or folder: {input_path}")
    root = hadoop_paths.qualify(spark, input_path)
    is_folder = F.lit(not hadoop_paths.is_file(spark, root))
    entries = spark.range(1, numPartitions=1).select(
        F.lit(root).alias("path"), is_folder.alias("is_folder")
    )
    # Repartition the top two directory levels so that no team's directory is traversed by a single task.
    for depth in range(3):
        partitioned = (
            entries.repartition(task_count(spark), "path") if depth else entries
        )
        entries = _flat_map(
            partitioned,
            partial(listed_files.expand, recursive=depth == 2),
            _ENTRY_SCHEMA,
        )

    files = entries.withColumns(
        {
            "file_name": F.substring_index("path", "/", -1),
            "directory": F.regexp_replace(
                F.substr("path", F.lit(len(root.rstrip("/")) + 2)), r"[^/]+\z", ""
            ),
        }
    )
    with_folder = files.withColumn(
        "folder",
        F.btrim(F.regexp_replace("directory", _PARTITION_DIR_PATTERN, ""), F.lit("/")),
    )
    deliveries = with_folder.select(
        F.coalesce(
            _extract_partition_value("file_id"),
            F.expr("xxhash64(path, size, modified_nanos DIV 1000)"),
        ).alias("file_id"),
        F.coalesce(_extract_partition_value("folder_id"), F.xxhash64("folder")).alias(
            "folder_id"
        ),
        "folder",
        "file_name",
        F.timestamp_micros(
            F.coalesce(
                _extract_partition_value("modified_at"),
                F.expr("modified_nanos DIV 1000"),
            )
        ).alias("modified_at"),
        "path",
        "size",
        "modified_nanos",
        "problem",
    )
    return materialize(deliveries, "deliveries")


def read_deliveries(
    deliveries: DataFrame, synonyms: Mapping[str, str] = SYNONYMS
) -> DataFrame:
    """Read and parse listed files; see :mod:`variantry.operators.ingestion` for the result.

    Non-CSV files are not opened. Unreadable files get the status 'empty', with two exceptions: 'bad_name' for a
    non-UTF-8 name, and 'changed' for a file modified since it was listed, which is deferred to the next listing.
    """
    block_bytes = int(deliveries.sparkSession.conf.get(CSV_BLOCK_BYTES, str(8 << 20)))
    should_read = has_csv_suffix("file_name") & F.isnull("problem")
    is_large = should_read & (F.col("size") > block_bytes)

    small_files = deliveries.where(~is_large).withColumn("is_wanted", should_read)
    texts = _flat_map(
        _repartition_by_path(small_files),
        _read_file_text,
        f"{DELIVERY_SCHEMA}, file_text string",
    )
    parsed = ingestion.parse_files(texts, synonyms)
    if not (large_files := deliveries.where(is_large)).isEmpty():
        parsed = parsed.unionByName(
            ingestion.parse_blocks(_read_blocks(large_files, block_bytes), synonyms)
        )
    overrides_status = F.col("problem").isin(
        listed_files.BAD_NAME, listed_files.CHANGED
    )
    return parsed.withColumn(
        "status", F.when(overrides_status, F.col("problem")).otherwise(F.col("status"))
    )


def _extract_partition_value(partition_key: str) -> Column:
    return F.regexp_extract(
        "directory", f"(?<![^/]){partition_key}=(-?[0-9]+)/", 1
    ).try_cast("long")


def _read_file_text(file: dict) -> Iterator[dict]:
    text, problem = (
        listed_files.read_text(file) if file["is_wanted"] else (None, file["problem"])
    )
    yield file | {"file_text": text, "problem": problem}


def _read_blocks(files: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per file and ``block_no``. ``text`` holds whole lines, or null if the file has a ``problem``."""
    blocks = materialize(_read_raw_blocks(files, block_bytes), "csv-text")
    file_window = Window.partitionBy("file_id")
    block_stats = blocks.select(
        "file_id",
        "place",
        (F.row_number().over(file_window.orderBy("place")) - 1)
        .cast("long")
        .alias("block_no"),
        (F.col("place") == F.max("place").over(file_window)).alias("is_last"),
        F.sum(F.length("content")).over(file_window).alias("n_read"),
        F.bool_and(F.is_valid_utf8(F.col("content").cast("string")))
        .over(file_window)
        .alias("is_text"),
    )
    # The size check allows for a byte-order mark dropped by the text source and a trailing newline added if missing.
    problem_expr = f"""
        CASE WHEN problem IS NOT NULL THEN problem
             WHEN size - nvl(n_read, 0) NOT IN (-1, 0, 2, 3) THEN '{listed_files.CHANGED}'
             WHEN NOT is_text THEN '{listed_files.NOT_UTF8}'
        END"""
    validated = (
        _check_files(files)
        .join(block_stats, "file_id", "left")
        .withColumn("problem", F.expr(problem_expr))
    )
    validated = materialize(validated.fillna({"block_no": 0}), "csv-block-numbers")
    text_expr = "string(left(content, length(content) - int(is_last AND size - n_read IN (-1, 2)))) AS text"
    valid_df = join_lookup(
        blocks, validated.where("problem IS NULL"), ["file_id", "place"]
    )
    rejected_df = validated.where("problem IS NOT NULL AND block_no = 0").selectExpr(
        *files.columns, "block_no", "NULL"
    )
    return valid_df.selectExpr(*files.columns, "block_no", text_expr).union(rejected_df)


def _read_raw_blocks(files: DataFrame, block_bytes: int) -> DataFrame:
    """Read blocks of lines (``content``) with their file position (``place``). A failed read yields partial output."""
    spark = files.sparkSession
    files = materialize(_check_files(files).where("problem IS NULL"), "large-files")

    def read_sequentially(file: dict) -> Iterator[dict]:
        for block_no, content in enumerate(
            listed_files.read_line_blocks(file, block_bytes)
        ):
            yield {
                "file_id": file["file_id"],
                "place": [0, block_no],
                "content": content,
            }

    is_skipped = F.col("path").rlike(_SKIPPED_BY_SPARK)
    schema = "file_id long, place array<long>, content binary"
    scans = [
        _flat_map(
            _repartition_by_path(files.where(is_skipped)), read_sequentially, schema
        )
    ]
    pending_files = files.where(~is_skipped).select("file_id", "path").toLocalIterator()
    reader = spark.read.options(
        lineSep="\n", ignoreMissingFiles=True, ignoreCorruptFiles=True
    )
    while file_batch := list(islice(pending_files, _PATHS_PER_SCAN)):
        lines = reader.text(
            [hadoop_paths.escape_glob(file.path) for file in file_batch]
        ).selectExpr(
            "_metadata.file_path",
            "_metadata.file_block_start",
            "value",
            "monotonically_increasing_id() AS line_id",
        )
        position = F.expr(
            f"array(file_block_start, line_id DIV {max(block_bytes // _TYPICAL_LINE_BYTES, 1)}) AS place"
        )
        blocks = lines.groupBy("file_path", position).agg(
            F.expr(
                r"binary(array_join(sort_array(collect_list(struct(line_id, value))).value, '\n') || '\n') AS content"
            )
        )
        decoded_path = F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B")))
        file_ids = F.broadcast(
            spark.createDataFrame(file_batch, "file_id long, path string")
        )
        blocks_with_id = blocks.join(
            file_ids, _strip_scheme(decoded_path) == _strip_scheme(F.col("path"))
        )
        scans.append(blocks_with_id.select("file_id", "place", "content"))
    return reduce(DataFrame.union, scans)


def _strip_scheme(path: Column) -> Column:
    return F.regexp_replace(path, r"\A[^:]+:/+", "")


def _check_files(files: DataFrame) -> DataFrame:
    """Revalidate ``files`` against the file system and update their ``problem`` column."""
    return _flat_map(
        _repartition_by_path(files),
        lambda file: [file | {"problem": listed_files.check_file(file)}],
        DELIVERY_SCHEMA,
    )


def _repartition_by_path(files: DataFrame) -> DataFrame:
    return files.repartition(task_count(files.sparkSession), "path")


def _flat_map(
    df: DataFrame, func: Callable[[dict], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each row and flatten the results into Arrow batches of bounded size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for record in (
            record
            for batch in iter_slices(batches)
            for row in batch.to_pylist()
            for record in func(row)
        ):
            buffer.append(record)
            n_bytes += sum(
                len(value) if isinstance(value, str | bytes) else 64
                for value in record.values()
            )
            if n_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(map_batches, schema)
