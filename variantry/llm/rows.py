"""Helpers for computing narrow per-row metadata and joining it back, to minimize shuffling of document text."""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from variantry.scaling.hot_keys import max_broadcast_bytes
from variantry.scaling.scratch import materialize_and_measure

KEY_TYPE = "struct<id: bigint, digest: bigint>"
_MAX_ID = (1 << 63) - 1


def row_key(id_column: str = "doc_id", content_column: str = "text") -> Column:
    """Build a non-null ``key`` column that sorts by ID and identifies a row by its ID and content."""
    sort_id = F.coalesce(F.col(id_column).cast("long"), F.lit(_MAX_ID))
    return F.struct(
        sort_id.alias("id"), F.xxhash64(id_column, content_column).alias("digest")
    ).alias("key")


def text_or_empty(column: str = "text") -> Column:
    """Cast ``column`` to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def utf8_bytes(column: str = "text") -> Column:
    """Return :func:`text_or_empty` as UTF-8 bytes."""
    return text_or_empty(column).cast("binary")


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def enrich_rows(
    df: DataFrame,
    lookup: DataFrame,
    columns: Callable[[Column], Mapping[str, Column]],
    key: Column | None = None,
) -> DataFrame:
    """Left-join ``df`` to ``lookup`` and add the ``columns`` derived from the matching row (a struct, or null).

    ``lookup`` must have at most one row per :func:`row_key`. It is broadcast if its measured size is within the
    broadcast threshold; otherwise a shuffle join is used.
    """
    join_key_column = temp_column_name()
    lookup_column = temp_column_name()
    materialized, n_bytes = materialize_and_measure(lookup, "facts")
    lookup_structs = materialized.select(F.struct("*").alias(lookup_column))
    if n_bytes <= max_broadcast_bytes(df.sparkSession):
        lookup_structs = F.broadcast(lookup_structs)
    keyed = df.withColumn(join_key_column, row_key() if key is None else key)
    joined = keyed.join(
        lookup_structs, F.col(join_key_column) == F.col(lookup_column)["key"], "left"
    )
    return joined.withColumns(dict(columns(F.col(lookup_column)))).drop(
        join_key_column, lookup_column
    )


def apply_preserving_columns(
    docs: DataFrame, operation: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``operation`` to ``docs`` and return only the original columns.

    Columns other than ``doc_id`` and ``text`` are aliased so that same-named output columns cannot overwrite them.
    """
    aliases = [
        name if name in ("doc_id", "text") else temp_column_name()
        for name in docs.columns
    ]
    return operation(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)
