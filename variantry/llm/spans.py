"""Utilities for zero-based, half-open spans ``[start, end)`` over the bytes or lines of a document."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent (``key``, ``start``, ``end``) rows into one ``spans`` array per key."""
    bounds_df = spans_df.groupBy("key").agg(
        F.sort_array(F.collect_list("start")).alias("starts"),
        F.sort_array(F.collect_list("end")).alias("ends"),
    )
    # With starts and ends sorted independently, a new span begins wherever a start exceeds the previous end.
    merged_starts = F.expr(
        "filter(starts, (edge, i) -> i = 0 OR edge > get(ends, i - 1))"
    )
    merged_ends = F.expr(
        "filter(ends, (edge, i) -> i = size(ends) - 1 OR edge < get(starts, i + 1))"
    )
    return bounds_df.select(
        "key", F.zip_with(merged_starts, merged_ends, _make_span).alias("spans")
    )


def spans_or_empty(spans: Column) -> Column:
    """Return ``spans``, or an empty array if it is null."""
    return F.coalesce(spans, F.array().cast("array<struct<start: int, end: int>>"))


def complement_spans(spans: Column, length: Column) -> Column:
    """Return the gaps in ``[0, length)`` not covered by merged ``spans``. The first and last gaps may be empty."""
    return F.zip_with(
        F.array_prepend(spans["end"], 0),
        F.array_append(spans["start"], length),
        _make_span,
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of merged ``spans``."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def _make_span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))
