"""Parse delivered CSV files into one canonical table of string-valued rows.

Each file is assigned the first matching ``status``:

======================  ======================================================================
``unsupported_format``  the file name does not end in '.csv' (case-insensitive)
``malformed``           a quote is unclosed, or a record has too many cells or bytes
``empty``               the file is unreadable or has no data records
``duplicate_column``    two headers map to the same canonical name
``missing_columns``     a required column is missing
``ok``                  otherwise; records shorter than the header are allowed
======================  ======================================================================

A *parsed* row holds a chunk of consecutive data ``records`` from one file, plus file-level metadata:
``raw_headers``, canonical ``column_names``, ``n_records``, ``status``, ``absent_columns`` and ``problem``
(the reason for a 'malformed' or 'empty' status). A typical file fits in one row and is never shuffled.
A large file spans several rows, each with a zero-based ``piece_no`` and a record offset, ``records_before``.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from variantry.functions import csv_text
from variantry.functions.cells import CELLS, MISSING_MARKERS, null_if_missing
from variantry.functions.headers import REQUIRED_COLUMNS, SYNONYMS, canonical_names
from variantry.functions.names import has_csv_suffix
from variantry.scaling.hot_keys import join_lookup, max_group_rows
from variantry.scaling.scratch import materialize

DELIVERY_KEY = ("folder_id", "file_name")

# Session config key. A record must fit in one task, and two stray quotes can turn most of a file into one record.
MAX_RECORD_BYTES_CONF = "spark.variantry.maxRecordBytes"

_REQUIRED_COLUMNS_SQL = f"array{REQUIRED_COLUMNS}"


def parse_files(files: DataFrame, synonyms: Mapping[str, str] = SYNONYMS) -> DataFrame:
    """Parse files given as rows of ``file_name`` and the full ``file_text``. Other columns are passed through."""
    passthrough_columns = files.drop("file_text", "problem").columns
    text = F.when(
        has_csv_suffix("file_name"), csv_text.strip_byte_order_mark(F.col("file_text"))
    )
    file_records = _with_records(
        files.withColumns({"text": text, "overlong": F.lit(False)})
    )
    validated = _with_status(
        file_records.withColumnRenamed("n_here", "n_all_records"), synonyms
    )

    chunk_size = max_group_rows(files.sparkSession)
    chunks = validated.withColumn(
        "piece_no",
        F.expr(f"explode(sequence(0, greatest(n_records - 1, 0) DIV {chunk_size}))"),
    )
    return _select_parsed_columns(chunks, passthrough_columns).selectExpr(
        "* EXCEPT (records)",
        f"slice(records, 2 + piece_no * {chunk_size}, {chunk_size}) AS records",
        f"piece_no * {chunk_size} AS records_before",
    )


def parse_blocks(
    blocks: DataFrame, synonyms: Mapping[str, str] = SYNONYMS
) -> DataFrame:
    """Parse large files given as line-aligned blocks: ``file_id``, ``file_name``, ``block_no``, ``text``.

    A null ``text`` marks the whole file as unreadable. File-level metadata is aggregated from a small
    summary of each block, so no task holds more than a few blocks of a file.
    """
    file_columns = blocks.drop("block_no", "text").columns
    text = F.col("text")
    text_without_bom = F.when(
        F.col("block_no") == 0, csv_text.strip_byte_order_mark(text)
    ).otherwise(text)
    materialized = materialize(
        blocks.withColumn("text", text_without_bom), "csv-blocks"
    )
    chunks = materialize(
        _with_records(_align_to_record_boundaries(materialized, file_columns)),
        "csv-pieces",
    )

    file_window = Window.partitionBy("file_id")
    is_readable = F.bool_and(F.isnotnull("n_here")).over(file_window)
    file_aggregates = {
        "first_record": F.min_by(
            "first_record", F.when(F.col("n_here") > 0, F.col("piece_no"))
        ),
        "n_all_records": F.sum("n_here"),
        "widest": F.max("widest"),
        "unclosed": F.bool_or("unclosed"),
        "overlong": F.bool_or("overlong"),
    }
    summaries = chunks.select(
        "file_id",
        "piece_no",
        (F.sum("n_here").over(file_window.orderBy("piece_no")) - F.col("n_here")).alias(
            "n_earlier"
        ),
        *(
            F.when(is_readable, agg.over(file_window)).alias(name)
            for name, agg in file_aggregates.items()
        ),
    )
    enriched = join_lookup(
        chunks.select(*file_columns, "piece_no", "records"),
        summaries,
        ["file_id", "piece_no"],
    )
    passthrough_columns = [column for column in file_columns if column != "problem"]
    return _select_parsed_columns(
        _with_status(enriched, synonyms), [*passthrough_columns, "n_earlier"]
    ).selectExpr(
        "* EXCEPT (records, n_earlier)",
        "IF(n_earlier = 0, slice(records, 2, array_size(records)), records) AS records",
        "greatest(n_earlier - 1, 0) AS records_before",
    )


def get_file_statuses(parsed: DataFrame) -> DataFrame:
    """Return one row per file with its ``status``, missing required columns and data record count."""
    return parsed.filter("piece_no = 0").drop(
        "piece_no", "records", "records_before", "raw_headers", "column_names"
    )


def extract_header_cells(parsed: DataFrame) -> DataFrame:
    """Return one row per header cell of each readable file, with its canonical name."""
    cells_sql = """transform(column_names, (name, i) -> struct(
        i + 1L AS column_no, raw_headers[i] AS raw_header, name AS canonical_name,
        size(array_remove(column_names, name)) < size(column_names) - 1 AS collides))"""
    headers = parsed.filter("piece_no = 0").selectExpr(
        "file_id",
        f"inline(CASE WHEN status NOT IN ('unsupported_format', 'malformed') THEN {cells_sql} END)",
    )
    return headers.selectExpr(
        "* EXCEPT (collides)",
        f"canonical_name IN {REQUIRED_COLUMNS} AS is_required",
        "collides",
    )


def canonical_rows(parsed: DataFrame, *file_columns: str) -> DataFrame:
    """Return one row per data record of each valid file: ``record_no``, the seven required cells and ``extras``.

    Column positions are resolved from each file's own header. ``file_columns`` are copied to every row.
    """
    layout = parsed.selectExpr(
        "file_id",
        *file_columns,
        "records_before",
        "IF(status = 'ok', records, NULL) AS usable",
        f"transform({_REQUIRED_COLUMNS_SQL}, name -> int(array_position(column_names, name)) - 1) AS places",
        f"""filter(transform(column_names, (name, place) -> struct(name, place)),
                   other -> other.name NOT IN {REQUIRED_COLUMNS}) AS others""",
    )
    # posexplode_outer stops the optimizer from inferring a non-empty filter, which would parse every file twice.
    records = layout.selectExpr(
        "*", "posexplode_outer(usable) AS (position, record)"
    ).filter("position IS NOT NULL")
    return records.withColumn("cells", csv_text.split_cells(F.col("record"))).select(
        "file_id",
        *file_columns,
        F.expr("records_before + position + 1 AS record_no"),
        *(
            null_if_missing(f"get(cells, places[{index}])").alias(column)
            for index, column in enumerate(CELLS)
        ),
        F.transform("others", _extra_cell).alias("extras"),
    )


def _extra_cell(other: Column) -> Column:
    cell = F.get("cells", other["place"])
    return F.struct(
        other["name"].alias("column_name"),
        F.when(~cell.isin(*MISSING_MARKERS), cell).alias("cell"),
    )


def _with_records(df: DataFrame) -> DataFrame:
    """Replace ``text`` with its ``records``, record count, first record and columns for detecting malformed CSV."""
    text = F.col("text")
    split = df.withColumns(
        {
            "records": csv_text.split_records(text),
            "unclosed": csv_text.has_unclosed_quote(text),
        }
    )
    largest_record_bytes = F.array_max(
        F.transform("records", lambda record: F.octet_length(record))
    )
    return split.drop("text").withColumns(
        {
            "overlong": F.col("overlong")
            | (largest_record_bytes > _max_record_bytes(df.sparkSession)),
            "n_here": F.array_size("records").cast("long"),
            "first_record": F.get("records", 0),
            "widest": F.array_max(F.transform("records", csv_text.count_cells)),
        }
    )


def _with_status(df: DataFrame, synonyms: Mapping[str, str]) -> DataFrame:
    """Derive canonical column names from the header in ``first_record`` and assign the file's status."""
    with_headers = df.withColumn(
        "raw_headers", csv_text.split_cells(F.col("first_record"))
    ).withColumns(
        {
            "column_names": canonical_names("raw_headers", synonyms),
            "is_csv": has_csv_suffix("file_name"),
        }
    )
    missing_columns_sql = f"array_except({_REQUIRED_COLUMNS_SQL}, column_names)"
    with_errors = with_headers.withColumn(
        "flaw",
        F.expr("""
        CASE WHEN overlong THEN 'record_too_long'
             WHEN unclosed THEN 'unclosed_quote'
             WHEN widest > array_size(raw_headers) THEN 'too_many_cells'
        END"""),
    )
    problem = (
        F.coalesce("problem", "flaw") if "problem" in df.columns else F.col("flaw")
    )
    validated = with_errors.withColumn("problem", problem).withColumn(
        "status",
        F.expr(f"""
        CASE WHEN NOT is_csv THEN 'unsupported_format'
             WHEN flaw IS NOT NULL THEN 'malformed'
             WHEN nvl(n_all_records, 0) < 2 THEN 'empty'
             WHEN size(array_distinct(column_names)) < size(column_names) THEN 'duplicate_column'
             WHEN size({missing_columns_sql}) > 0 THEN 'missing_columns'
             ELSE 'ok'
        END"""),
    )
    return validated.selectExpr(
        "*",
        f"IF(status = 'missing_columns', {missing_columns_sql}, array()) AS absent_columns",
        "IF(status IN ('unsupported_format', 'malformed'), NULL, greatest(n_all_records - 1, 0)) AS n_records",
    )


def _select_parsed_columns(chunks: DataFrame, columns: list[str]) -> DataFrame:
    return chunks.select(
        *columns,
        "piece_no",
        "raw_headers",
        "column_names",
        "status",
        "problem",
        "absent_columns",
        "n_records",
        "records",
    )


def _align_to_record_boundaries(
    blocks: DataFrame, file_columns: list[str]
) -> DataFrame:
    """Regroup blocks into chunks of complete records, moving each record's continuation to the chunk it starts in.

    Whether a block ends inside a quoted cell depends on whether it starts in one, so both cases are
    evaluated. If they agree, the block resets the quote state; otherwise it preserves or toggles it. A single
    window over these flags, with one row per block, then gives the quote state after each block.
    """
    text = F.coalesce("text", F.lit(""))
    transitions = blocks.select(
        "file_id",
        "block_no",
        csv_text.has_unclosed_quote(text).alias("opens"),
        csv_text.has_unclosed_quote(F.concat(F.lit('"'), text)).alias("stays_open"),
    )
    window_sql = "OVER (PARTITION BY file_id ORDER BY block_no)"
    with_parity = transitions.selectExpr(
        "*", f"count_if(opens AND NOT stays_open) {window_sql} % 2 = 1 AS flipped"
    )
    last_reset_sql = f"last(CASE WHEN opens = stays_open THEN opens != flipped END, true) {window_sql}"
    end_states = with_parity.selectExpr(
        "file_id", "block_no", f"nvl({last_reset_sql}, false) != flipped AS ends_open"
    )
    start_states = end_states.selectExpr(
        "file_id", "block_no", f"lag(ends_open, 1, false) {window_sql} AS starts_open"
    )
    continuation = F.when(
        F.col("starts_open"), csv_text.extract_record_remainder(F.col("text"))
    ).otherwise(F.lit(""))
    split = join_lookup(blocks, start_states, ["file_id", "block_no"]).withColumn(
        "head", continuation
    )
    split = materialize(
        split.withColumn("text", F.substr("text", F.length("head") + 1)), "csv-heads"
    )
    # Assign each continuation (``head``) to the nearest preceding block that still has text.
    # Continuations whose combined size exceeds the record limit are not collected.
    owner_sql = """max(IF(text <=> '', NULL, block_no))
               OVER (PARTITION BY file_id ORDER BY block_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    owners = split.selectExpr(
        "file_id", "block_no", "octet_length(head) AS n_bytes", f"{owner_sql} AS owner"
    ).selectExpr(
        "* EXCEPT (n_bytes)",
        f"sum(n_bytes) OVER (PARTITION BY file_id, owner) > {_max_record_bytes(blocks.sparkSession) + 2} AS overlong",
    )
    fragments = join_lookup(split, owners, ["file_id", "block_no"]).selectExpr(
        *file_columns,
        "block_no",
        """stack(2,
        block_no, text, false, nvl(owner, 0), IF(overlong, '', head), overlong) AS (piece_no, text, overlong)""",
    )
    concat_sql = "array_join(sort_array(collect_list(struct(block_no, text))).text, '')"
    return fragments.groupBy(*file_columns, "piece_no").agg(
        F.expr(f"IF(count(text) = count(*), {concat_sql}, NULL) AS text"),
        F.bool_or("overlong").alias("overlong"),
    )


def _max_record_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_RECORD_BYTES_CONF, str(32 << 20)))
