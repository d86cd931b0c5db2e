"""Deduplicate passages using sliding windows of consecutive lines. Runs entirely in the JVM."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from variantry.llm.rows import enrich_rows, let, row_key, text_or_empty
from variantry.llm.spans import (
    total_span_length,
    complement_spans,
    merge_spans,
    spans_or_empty,
)
from variantry.scaling.scratch import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove all lines in any window of ``window_lines`` lines that duplicates an earlier window in the corpus.

    Lines are split on ``\\n`` and trimmed for comparison. Blank lines are skipped when forming windows and removed
    only inside a duplicate window. Ordering is by ``doc_id``, then line number, so repeats within a document count.

    ``text`` is replaced by the remaining lines. ``removed_lines`` lists the removed line number spans, and
    ``n_removed_lines`` is their total length. Null texts and texts with too few lines are unchanged. Rows with the same
    id and text count as one document and get the same result; different texts that share an id are ordered by hash.
    """
    if window_lines < 1:
        raise ValueError("A window needs at least one line.")
    windows = materialize(_hash_line_windows(docs, window_lines), "line-windows")
    position = F.struct("key", "start")
    window_counts = windows.groupBy("high", "low").agg(
        F.min(position).alias("first"), F.count("*").alias("n_places")
    )
    # Materialize to get a plain join input, so adaptive execution can split partitions skewed by very common windows.
    repeated_windows = materialize(
        window_counts.filter("n_places > 1").drop("n_places"), "repeated-windows"
    )
    duplicates = windows.join(repeated_windows, ["high", "low"]).filter(
        position != F.col("first")
    )
    return enrich_rows(
        docs,
        merge_spans(duplicates),
        lambda match: {
            "text": F.when(match.isNull(), F.col("text")).otherwise(
                _remove_line_spans(match["spans"])
            ),
            "removed_lines": spans_or_empty(match["spans"]),
            "n_removed_lines": total_span_length(spans_or_empty(match["spans"])),
        },
    )


def _hash_line_windows(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return each window's line span and two 64-bit hashes. A single hash would collide across trillions of windows."""

    def hash_line(line: Column, line_number: Column) -> Column:
        return let(
            F.btrim(line, F.lit(WHITE_SPACE)),
            lambda trimmed: F.when(
                trimmed != "",
                F.struct(
                    line_number.alias("number"),
                    F.xxhash64(trimmed).alias("high"),
                    F.xxhash64(F.lit(1), trimmed).alias("low"),
                ),
            ),
        )

    def hash_window(lines: Column) -> Column:
        return F.struct(
            F.xxhash64(lines["high"]).alias("high"),
            F.xxhash64(lines["low"]).alias("low"),
            lines[0]["number"].alias("start"),
            (lines[window_lines - 1]["number"] + 1).alias("end"),
        )

    def build_windows(lines: Column) -> Column:
        starts = F.when(
            F.size(lines) >= window_lines,
            F.sequence(F.lit(1), F.size(lines) - window_lines + 1),
        )
        return F.transform(
            starts, lambda start: let(F.slice(lines, start, window_lines), hash_window)
        )

    non_blank_lines = F.array_compact(
        F.transform(F.split(text_or_empty(), "\n"), hash_line)
    )
    return docs.select(row_key(), "text").select(
        "key", F.inline(let(non_blank_lines, build_windows))
    )


def _remove_line_spans(spans: Column) -> Column:
    def get_remaining_lines(lines: Column) -> Column:
        gaps = complement_spans(spans, F.size(lines))
        return F.flatten(
            F.transform(
                gaps,
                lambda gap: F.slice(lines, gap["start"] + 1, gap["end"] - gap["start"]),
            )
        )

    return F.array_join(let(F.split(text_or_empty(), "\n"), get_remaining_lines), "\n")
