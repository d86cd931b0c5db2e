"""Exact ranks and order statistics for samples of any size.

Functions operate on one or all of the ``parts`` of :class:`Samples`, where a row represents ``n_rows`` equal values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from variantry.operators.statistics.samples import (
    Histogram,
    Samples,
    build_variant_pairs,
)
from variantry.scaling.hot_keys import SkewAwareLookup, max_group_rows, task_count
from variantry.scaling.ordered import (
    SLICE,
    is_sliced,
    max_aggregate,
    union_parts,
    with_window_aggregates,
    min_aggregate,
    total,
)
from variantry.scaling.scratch import materialize

_CROSS_SLICE_BLOCK_ID = -1


def with_mid_ranks(part: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rank values within each group, assigning ties their average rank.

    Adds ``n_tied``, ``mid_rank`` and ``centred_rank``, which is the rank minus the group's mean rank.
    """
    running_counts = with_window_aggregates(
        part,
        keys,
        ["value"],
        before={"n_before": total("n_rows")},
        overall={"n_pooled": total("n_rows")},
    )
    tie_window = f"OVER (PARTITION BY {', '.join(keys)}, value)"
    tie_counts = running_counts.selectExpr(
        "*",
        f"sum(n_rows) {tie_window} AS n_tied",
        f"min(n_before) {tie_window} AS n_smaller",
    )
    return tie_counts.selectExpr(
        *part.columns,
        "n_tied",
        "n_smaller + (n_tied + 1) / 2 AS mid_rank",
        "n_smaller + (n_tied - n_pooled) / 2 AS centred_rank",
    )


def with_sample_positions(part: DataFrame, variant_keys: Sequence[str]) -> DataFrame:
    """Add the count of preceding values in the variant (``n_before``) and the variant's size, min and max."""
    sample_aggregates = {
        "sample_size": total("n_rows"),
        "sample_min": min_aggregate("value"),
        "sample_max": max_aggregate("value"),
    }
    return with_window_aggregates(
        part,
        variant_keys,
        ["value"],
        before={"n_before": total("n_rows")},
        overall=sample_aggregates,
    )


def order_statistics(part: DataFrame, variant_keys: Sequence[str]) -> DataFrame:
    """Explode to one row per observation, with its position ``order_no`` in the variant's sorted sample."""
    positioned = with_sample_positions(part, variant_keys)
    first = "n_before + 1"
    last = "n_before + n_rows"
    if is_sliced(part):
        # A hot-key row can represent billions of equal values, so chunk and repartition it before exploding.
        chunk_size = max_group_rows(part.sparkSession)
        chunks = positioned.withColumn(
            "start", F.expr(f"explode(sequence({first}, {last}, {chunk_size}))")
        )
        positioned = chunks.repartition(
            task_count(part.sparkSession), *variant_keys, "start"
        )
        first = "start"
        last = f"least(start + {chunk_size - 1}, {last})"
    positions = F.expr(f"explode(sequence({first}, {last}))")
    return (
        positioned.withColumn("order_no", positions)
        .withColumn("n_rows", F.expr("1L"))
        .drop("start")
    )


def exact_quantiles(samples: Samples, **probabilities: float) -> DataFrame:
    """Compute each variant's ``n_values`` and the named quantiles, using linear interpolation."""

    def value_at(position: str) -> str:
        return f"max(double(value)) FILTER (WHERE {position} BETWEEN n_before AND n_before + n_rows - 1)"

    def quantile(q: float) -> Column:
        position = f"((sample_size - 1) * {q}D)"
        lower = value_at(f"floor{position}")
        upper = value_at(f"ceil{position}")
        return F.expr(
            f"{lower} + ({upper} - {lower}) * max({position} - floor{position})"
        )

    keys = samples.variant_keys
    aggregates = [
        F.sum("n_rows").alias("n_values"),
        *(quantile(q).alias(name) for name, q in probabilities.items()),
    ]
    return union_parts(
        with_sample_positions(part, keys).groupBy(*keys).agg(*aggregates)
        for part in samples.parts
    )


def rank_aggregates(sample_filter: str = "true") -> list[Column]:
    """Return the aggregates over mid-ranks that the rank tests require.

    ``rank_excess`` is the rank sum of the rows matching ``sample_filter`` minus its expected value.
    ``rank_spread`` is the sum of squared centred ranks, which includes the tie correction and, unlike the
    textbook difference of cubes, is numerically stable on large samples.
    """
    return [
        F.expr(
            f"sum(n_rows * centred_rank) FILTER (WHERE {sample_filter}) AS rank_excess"
        ),
        F.expr("sum(n_rows * centred_rank * centred_rank) AS rank_spread"),
        F.expr("max(n_tied) > 1 AS has_ties"),
    ]


def pooled_ranks(samples: Samples) -> DataFrame:
    """Return one row per variant and distinct value, with its mid-rank across the experiment."""
    ranked = (with_mid_ranks(part, samples.keys) for part in samples.parts)
    columns = [*samples.variant_keys, "value", "n_tied", "mid_rank"]
    return union_parts(
        part.groupBy(*columns).agg(F.sum("n_rows").alias("n_rows")) for part in ranked
    )


def pair_ranks(
    parts: Sequence[DataFrame], pairs: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Rank values within each variant pair and return the rank aggregates for ``group_a``.

    To avoid a cross join, each value is replicated once per pair that contains its variant, then sorted.
    """
    variant_keys = [*keys, "user_group"]
    pair_keys = [*keys, "group_a", "group_b"]
    directed_pairs = pairs.selectExpr(
        *keys, "stack(2, group_a, group_b, group_b, group_a) AS (user_group, rival)"
    )
    rival_lookup = SkewAwareLookup(
        directed_pairs.groupBy(*variant_keys).agg(
            F.collect_list("rival").alias("rivals")
        ),
        variant_keys,
    )

    def replicate_per_pair(values: DataFrame, is_skewed: bool) -> DataFrame:
        return (
            rival_lookup.join(values, is_skewed=is_skewed)
            .withColumn("rival", F.explode("rivals"))
            .selectExpr(
                *values.columns,
                "least(user_group, rival) AS group_a",
                "greatest(user_group, rival) AS group_b",
            )
        )

    def rank_within_pairs(part: DataFrame) -> DataFrame:
        if not is_sliced(part):
            return with_mid_ranks(replicate_per_pair(part, is_skewed=False), pair_keys)
        block_ranks = with_mid_ranks(
            replicate_per_pair(_to_rank_blocks(part, variant_keys), is_skewed=True),
            [*pair_keys, "block"],
        )
        return block_ranks.withColumn(
            "n_tied", F.when(F.col("block") != _CROSS_SLICE_BLOCK_ID, F.col("n_tied"))
        )

    return union_parts(
        rank_within_pairs(part)
        .groupBy(*pair_keys)
        .agg(*rank_aggregates("user_group = group_a"))
        for part in parts
    )


def _to_rank_blocks(sliced: DataFrame, variant_keys: Sequence[str]) -> DataFrame:
    """Split the values of skewed experiments into blocks that can be ranked independently.

    A value's centred rank is its centred rank within its slice plus the slice's centred rank among all slices.
    Like within-group and between-group sums of squares, the rank aggregates are therefore additive over one
    block per slice plus a cross-slice block, in which each value is replaced by its slice index.
    """
    slice_sizes = sliced.groupBy(*variant_keys, F.col(SLICE).alias("value")).agg(
        F.sum("n_rows").alias("n_rows")
    )
    return sliced.withColumnRenamed(SLICE, "block").unionByName(
        slice_sizes.withColumn("block", F.lit(_CROSS_SLICE_BLOCK_ID))
    )


def probability_of_superiority(histogram: Histogram) -> DataFrame:
    """Compute P(A > B) + 0.5 * P(A = B) for each variant pair, where A is a value from ``group_a``.

    Only distinct values are ranked, using the same exact method regardless of experiment size.
    """
    pair_keys = [*histogram.keys, "group_a", "group_b"]
    sizes = histogram.counts.groupBy(*histogram.variant_keys).agg(
        F.sum("n_rows").alias("n")
    )
    pairs = materialize(
        build_variant_pairs(sizes, histogram.keys).selectExpr(
            *pair_keys, "a.n n_a", "b.n n_b"
        ),
        "pairs",
    )
    return pairs.join(
        pair_ranks(histogram.parts, pairs, histogram.keys), pair_keys
    ).selectExpr(
        *pairs.columns,
        "least(greatest(0.5D + rank_excess / n_a / n_b, 0), 1) AS superiority",
    )
