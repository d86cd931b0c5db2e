"""Skew-aware joins and splits for data in which one key holds a large share of the rows.

Two session settings tune performance without affecting results:

``spark.variantry.maxGroupRows``
    A group with more rows than this is *hot* and is distributed across multiple tasks.
``spark.variantry.maxBroadcastBytes``
    A table is broadcast only if its measured size does not exceed this threshold.
"""

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate, islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from variantry.scaling.scratch import materialize_and_measure

MAX_GROUP_ROWS = "spark.variantry.maxGroupRows"
MAX_BROADCAST_BYTES = "spark.variantry.maxBroadcastBytes"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Maximum number of hot keys. Any other key holds at most 1 / HOTTEST_KEYS of the rows, which a plain shuffle handles.
HOTTEST_KEYS = 10_000


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task should process."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "100000"))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold for a single join, in bytes."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(32 << 20)))


def task_count(spark: SparkSession) -> int:
    """Return the target parallelism: the cluster's core count or the configured shuffle partitions, if higher.

    Spark's default partition count is unrelated to cluster size, so it applies only with dynamic allocation.
    """
    dynamic_allocation = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    partitions = (
        spark.conf.get(SHUFFLE_PARTITIONS)
        if dynamic_allocation
        else spark.conf.get(SHUFFLE_PARTITIONS, None)
    )
    return max(int(partitions or 1), spark.sparkContext.defaultParallelism)


class HotKeys(NamedTuple):
    """A table's hot keys. ``sizes`` maps values of the SQL expression ``code`` to row counts, largest first."""

    code: str
    sizes: dict[int | None, int]

    @property
    def condition(self) -> Column:
        """A predicate matching these keys; never null. Supports Parquet predicate pushdown for an integer key."""
        values = ", ".join(f"{value}L" for value in self.sizes if value is not None)
        predicate = (
            f"{self.code} IS NOT NULL AND {self.code} IN ({values})"
            if values
            else "false"
        )
        return F.expr(
            f"{self.code} IS NULL OR {predicate}" if None in self.sizes else predicate
        )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], sizes: DataFrame | None = None
) -> HotKeys:
    """Find up to ``HOTTEST_KEYS`` hot keys in ``df``. If ``sizes`` is provided, ``df`` is not scanned.

    ``sizes`` contains the key columns and ``n_rows``, with one or more rows per key. Keys other than a single integer
    are hashed, so each takes 8 bytes. A hash collision only causes a key to be treated as hot; results stay exact.
    """
    is_integer = len(keys) == 1 and isinstance(
        df.schema[keys[0]].dataType, IntegralType
    )
    key_expr = keys[0] if is_integer else f"xxhash64({', '.join(keys)})"
    counts = df.selectExpr(*keys, "1L AS n_rows") if sizes is None else sizes
    totals = counts.groupBy(F.expr(key_expr).alias("code")).agg(
        F.sum("n_rows").alias("n_rows")
    )
    hot_counts = totals.filter(F.col("n_rows") > max_group_rows(df.sparkSession))
    return HotKeys(
        key_expr, dict(hot_counts.orderBy(F.desc("n_rows"), "code").take(HOTTEST_KEYS))
    )


class SkewAwareLookup:
    """A lookup table with at most one row per key, materialized and measured for joins with skewed data.

    A small table is broadcast in full. For a large table, only the hot keys' entries are broadcast, so
    rows with those keys avoid a shuffle. The remaining, evenly distributed rows use a shuffle join.
    """

    def __init__(self, lookup_df: DataFrame, keys: Sequence[str]) -> None:
        self.keys = list(keys)
        self.table, self.n_bytes = materialize_and_measure(lookup_df, "lookup")

    def join(
        self, df: DataFrame, how: str = "inner", is_skewed: bool = True
    ) -> DataFrame:
        """Join ``df`` to the lookup table, preserving its column order; ``how`` is inner, left, semi or anti.

        Pass ``is_skewed=False`` to skip hot key detection when ``df`` is known to have no hot keys.
        """
        if self._is_small():
            joined = df.join(F.broadcast(self.table), self.keys, how)
        elif is_skewed and (hot_keys := find_hot_keys(df, self.keys)).sizes:
            joined = self._join_around(hot_keys, df, how)
        else:
            joined = df.join(self.table, self.keys, how)
        return joined.selectExpr(*dict.fromkeys(df.columns + joined.columns))

    def rows_of(self, df: DataFrame, sizes: DataFrame, spread_by: str) -> DataFrame:
        """Semi-join ``df`` to the lookup table in a single pass; for ``sizes``, see :func:`find_hot_keys`.

        If the table is large, hot keys are salted on the ``spread_by`` column to distribute them across all tasks.
        """
        if self._is_small():
            return self.join(df, "semi")
        n_salts = F.when(
            find_hot_keys(df, self.keys, sizes).condition, task_count(df.sparkSession)
        ).otherwise(1)
        salted_df = df.withColumn("salt", F.pmod(F.hash(spread_by), n_salts))
        replicated_lookup = self._in_types_of(df).withColumn(
            "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        return salted_df.join(replicated_lookup, [*self.keys, "salt"], "semi").select(
            df.columns
        )

    def _is_small(self) -> bool:
        return self.n_bytes <= max_broadcast_bytes(self.table.sparkSession)

    def _in_types_of(self, df: DataFrame) -> DataFrame:
        """Cast the lookup's join keys to their types in ``df``, since hot key hashes depend on the data type."""
        return self.table.withColumns(
            {key: F.col(key).cast(df.schema[key].dataType) for key in self.keys}
        )

    def _join_around(self, hot_keys: HotKeys, df: DataFrame, how: str) -> DataFrame:
        lookup_df = self._in_types_of(df)
        is_hot = _select_broadcastable_keys(lookup_df, hot_keys).condition
        hot_joined = df.filter(is_hot).join(
            F.broadcast(lookup_df.filter(is_hot)), self.keys, how
        )
        return (
            df.filter(~is_hot).join(self.table, self.keys, how).unionByName(hot_joined)
        )


def _select_broadcastable_keys(lookup_df: DataFrame, hot_keys: HotKeys) -> HotKeys:
    """Select the most frequent keys whose lookup rows together fit the broadcast threshold; always at least one."""
    entry_sizes = lookup_df.filter(hot_keys.condition).selectExpr(
        hot_keys.code, "octet_length(to_json(struct(*)))"
    )
    # Safe to collect: at most HOTTEST_KEYS rows of two numbers each.
    bytes_by_key = dict(entry_sizes.collect())
    cumulative_bytes = list(
        accumulate(bytes_by_key.get(key, 0) for key in hot_keys.sizes)
    )
    n_keys = max(
        bisect_right(cumulative_bytes, max_broadcast_bytes(lookup_df.sparkSession)), 1
    )
    return hot_keys._replace(sizes=dict(islice(hot_keys.sizes.items(), n_keys)))


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup_df`` (at most one row per key); see :class:`SkewAwareLookup`."""
    return SkewAwareLookup(lookup_df, keys).join(df, how)


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Perform a many-to-many inner join, salting keys whose output is too large for a single task.

    Adaptive query execution detects skew from a join's input size, so it misses keys with high fan-out.
    For those keys, left rows are salted on ``spread_by`` and right rows are replicated for each salt value.
    """
    spark, keys = left.sparkSession, list(keys)
    sides = left.selectExpr(*keys, "true AS is_left").unionByName(
        right.selectExpr(*keys, "false AS is_left")
    )
    sizes = sides.groupBy(*keys).agg(
        F.count_if("is_left").alias("n_left"),
        F.expr("count_if(NOT is_left) AS n_right"),
    )
    n_salts = f"least(ceil(double(n_left) * n_right / {max_group_rows(spark)}), n_left, {task_count(spark)})"
    salt_counts = SkewAwareLookup(
        sizes.selectExpr(*keys, f"{n_salts} AS n_salts").filter("n_salts > 1"), keys
    )
    if salt_counts.table.isEmpty():
        return left.repartition(task_count(spark), *keys).join(right, keys)
    salted = salt_counts.join(left, "left").withColumn(
        "salt", F.expr(f"pmod(xxhash64({spread_by}), nvl(n_salts, 1))")
    )
    replicated = salt_counts.join(right, "left").withColumn(
        "salt", F.expr("explode(sequence(0, nvl(n_salts, 1) - 1))")
    )
    repartitioned = salted.drop("n_salts").repartition(task_count(spark), *keys, "salt")
    return repartitioned.join(replicated.drop("n_salts"), [*keys, "salt"]).drop("salt")
