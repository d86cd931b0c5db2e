"""Ordered running aggregates over groups of any size.

A window function processes each group in a single task. Regular groups use a plain window, while hot groups are
range-partitioned into consecutive slices. Each slice is scanned independently and merged with the aggregates of
the preceding slices. Algorithms built on :func:`with_window_aggregates` handle both cases with the same code.
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from variantry.scaling.hot_keys import (
    HotKeys,
    find_hot_keys,
    max_group_rows,
    task_count,
)
from variantry.scaling.scratch import materialize

SLICE = "slice_no"

# Range boundaries are sampled, so slices vary in size. Using several slices per task balances the load.
_SLICES_PER_TASK = 4


class MergeableAggregate(NamedTuple):
    """An ``aggregate`` of ``value``, with a ``merge`` function combining partial results of consecutive row ranges."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    needs_order: bool = False


def total(expr: str) -> MergeableAggregate:
    """Build an aggregate that sums the SQL expression ``expr``, returning 0 for empty input."""
    return MergeableAggregate(
        F.expr(expr),
        F.sum,
        lambda earlier, later: F.zeroifnull(earlier) + F.zeroifnull(later),
    )


def min_aggregate(expr: str) -> MergeableAggregate:
    """Build an aggregate for the minimum of ``expr``."""
    return MergeableAggregate(F.expr(expr), F.min, F.least)


def max_aggregate(expr: str) -> MergeableAggregate:
    """Build an aggregate for the maximum of ``expr``."""
    return MergeableAggregate(F.expr(expr), F.max, F.greatest)


def last_non_null_aggregate(expr: str) -> MergeableAggregate:
    """Build an aggregate for the last non-null value of ``expr``."""
    last = partial(F.last, ignorenulls=True)
    return MergeableAggregate(
        F.expr(expr),
        last,
        lambda earlier, later: F.coalesce(later, earlier),
        needs_order=True,
    )


def is_sliced(df: DataFrame) -> bool:
    """Return whether ``df`` contains hot groups that have been split into slices."""
    return SLICE in df.columns


def split_ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    pre_aggregate: Callable[[DataFrame], DataFrame] = lambda df: df,
    hot_keys: HotKeys | None = None,
) -> list[DataFrame]:
    """Split ``df`` into a DataFrame of regular groups and, if any are hot, one of hot groups with slice numbers.

    Slice numbers increase with ``order_by``, and tied rows share a slice. ``pre_aggregate`` can
    reduce the hot rows first, so that many ties do not produce an oversized slice. If ``hot_keys``
    is not provided, hot keys are detected in one pass over ``df``.
    """
    hot_keys = hot_keys or find_hot_keys(df, keys)
    if not hot_keys.sizes:
        return [df]
    spark = df.sparkSession
    is_hot = hot_keys.condition
    n_hot_rows = sum(hot_keys.sizes.values())
    n_slices = _SLICES_PER_TASK * min(
        math.ceil(n_hot_rows / max_group_rows(spark)), task_count(spark)
    )
    partitioned = pre_aggregate(df.filter(is_hot)).repartitionByRange(
        n_slices, *keys, *order_by
    )
    # Materialize the slices so that downstream reads and task retries see the same boundaries.
    return [
        df.filter(~is_hot),
        materialize(partitioned.withColumn(SLICE, F.spark_partition_id()), "slices"),
    ]


def union_parts(parts: Iterable[DataFrame]) -> DataFrame:
    """Union ``parts`` by column name, dropping the slice number."""
    return reduce(DataFrame.unionByName, (part.drop(SLICE) for part in parts))


def with_window_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    before: Mapping[str, MergeableAggregate],
    overall: Mapping[str, MergeableAggregate] | None = None,
) -> DataFrame:
    """Add ``before`` aggregates over preceding rows in each group and ``overall`` aggregates over the whole group."""
    overall = overall or {}
    if not is_sliced(df):
        preceding_rows, all_rows = _build_window_specs(keys, order_by)
        return df.withColumns(
            {
                name: _merge_window_aggregate(agg, F.lit(None), preceding_rows)
                for name, agg in before.items()
            }
            | {
                name: agg.aggregate(agg.value).over(all_rows)
                for name, agg in overall.items()
            }
        )

    slice_keys = [*keys, SLICE]
    aggs = {**before, **overall}
    partials = df.groupBy(*slice_keys).agg(
        *(_aggregate_slice(agg, order_by).alias(name) for name, agg in aggs.items())
    )
    preceding_slices, all_slices = _build_window_specs(keys, [SLICE])
    merged_partials = partials.withColumns(
        {
            name: agg.aggregate(F.col(name)).over(
                preceding_slices if name in before else all_slices
            )
            for name, agg in aggs.items()
        }
    )
    preceding_rows, _ = _build_window_specs(slice_keys, order_by)
    result = df.join(materialize(merged_partials, "carried"), slice_keys).withColumns(
        {
            name: _merge_window_aggregate(agg, F.col(name), preceding_rows)
            for name, agg in before.items()
        }
    )
    return result.select(*df.columns, *aggs)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **before: MergeableAggregate
) -> DataFrame:
    """Add the named aggregates to ``df``, computed over the preceding rows in each group."""
    return union_parts(
        with_window_aggregates(part, keys, order_by, before)
        for part in split_ordered_groups(df, keys, order_by)
    )


def _build_window_specs(
    keys: Sequence[str], order_by: Sequence[str]
) -> tuple[WindowSpec, WindowSpec]:
    """Build windows over the preceding rows and over all rows. They share an ordering, so Spark sorts only once."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    start = Window.unboundedPreceding
    return window.rowsBetween(start, -1), window.rowsBetween(
        start, Window.unboundedFollowing
    )


def _merge_window_aggregate(
    agg: MergeableAggregate, initial_value: Column, window: WindowSpec
) -> Column:
    return agg.merge(initial_value, agg.aggregate(agg.value).over(window))


def _aggregate_slice(agg: MergeableAggregate, order_by: Sequence[str]) -> Column:
    if agg.needs_order:
        return F.max_by(agg.value, F.when(agg.value.isNotNull(), F.struct(*order_by)))
    return agg.aggregate(agg.value)
