"""Nonparametric percentile bootstrap confidence intervals for net revenue per buyer.

Each resample draws whole rows with replacement and has the same row count as the variant. The variant's distinct
rows are hash-partitioned into chunks. Draws are first allocated across chunks, then sampled within each chunk,
and the partial sums are aggregated. A small variant has a single chunk.

Seeds are derived from the variant keys and rows are sampled in sorted order, so results are deterministic across
task retries and changes in partitioning.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from variantry.operators.statistics.samples import Samples
from variantry.scaling.batches import iter_slices, small_batches
from variantry.scaling.hot_keys import join_lookup, task_count
from variantry.scaling.scratch import materialize

MIN_ROWS = 8
# Target number of distinct rows per chunk.
CHUNK_ROWS = 2000


def per_buyer_intervals(
    samples: Samples, confidence_level: float = 0.95, n_resamples: int = 600
) -> DataFrame:
    """Return sum(value) / sum(buyers) and its confidence interval for each variant with at least ``MIN_ROWS`` rows."""
    spark = samples.rows.sparkSession
    keys = samples.variant_keys
    variant_cols = [*keys, "n_rows", "per_buyer"]

    # Even the smallest chunk produces two sums per resample, so emit results a few chunks at a time.
    @F.arrow_udf("value array<double>, buyers array<double>")
    def compute_resample_sums(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunks in iter_slices(batches):
            yield _resample_chunks(chunks, n_resamples)

    # Use a fixed partition count: each row is far more expensive to process than its size suggests.
    chunks = _split_into_chunks(samples).repartition(task_count(spark), *keys, "chunk")
    resample_args = F.struct(
        "sample.value",
        "sample.buyers",
        "sample.count",
        "n_before",
        "n_rows",
        F.xxhash64(*keys),
    )
    resampled = chunks.withColumn(
        "own", compute_resample_sums(resample_args)
    ).withColumn("sums", F.arrays_zip("own.value", "own.buyers"))

    # Single-chunk variants need no further aggregation, which avoids a shuffle.
    single_chunk_ratios = resampled.filter("n_chunks = 1").selectExpr(
        *variant_cols, "transform(sums, one -> one.value / one.buyers) AS ratios"
    )
    partial_sums = resampled.filter("n_chunks > 1").selectExpr(
        *variant_cols, "posexplode_outer(sums) AS (resample, share)"
    )
    multi_chunk_ratios = partial_sums.groupBy(*variant_cols, "resample").agg(
        F.expr("sum(share.value) / sum(share.buyers) AS ratio")
    )
    ratios = single_chunk_ratios.union(
        multi_chunk_ratios.groupBy(*variant_cols).agg(F.collect_list("ratio"))
    )
    lower_index, upper_index = (
        round((1 + sign * confidence_level) / 2 * (n_resamples - 1)) for sign in (-1, 1)
    )
    intervals = ratios.withColumn("ratios", F.sort_array("ratios")).selectExpr(
        *variant_cols,
        f"ratios[{lower_index}] AS ci_lower",
        f"ratios[{upper_index}] AS ci_upper",
    )
    # Materialize here, or the caller's action would send Python thousands of chunks per batch, each with up to thousands of rows.
    with small_batches(spark):
        return materialize(intervals, "intervals")


def count_draws_before(
    position: int, n_rows: int, seed: int, n_resamples: int
) -> np.ndarray:
    """Count how many of each resample's ``n_rows`` draws select rows before ``position``.

    The row range is repeatedly bisected, and the draws are split binomially with a seed derived from the range bounds.
    All chunks therefore compute the same multinomial allocation without coordination.
    """
    low, high = 0, n_rows
    draws_before = np.zeros(n_resamples, np.int64)
    draws_in_range = np.full(n_resamples, n_rows)
    while low < position < high:
        middle = (low + high) // 2
        left_draws = np.random.default_rng([seed, 0, low, high]).binomial(
            draws_in_range, (middle - low) / (high - low)
        )
        if position < middle:
            high, draws_in_range = middle, left_draws
        else:
            low = middle
            draws_before = draws_before + left_draws
            draws_in_range = draws_in_range - left_draws
    return draws_before + draws_in_range * (position == high)


def _resample_chunks(chunks: pa.StructArray, n_resamples: int) -> pa.StructArray:
    """Apply :func:`_resample` to each chunk, passing its struct fields as positional arguments."""
    fields = (
        (
            field.to_numpy(zero_copy_only=False)
            if pa.types.is_nested(field.type)
            else field.to_pylist()
        )
        for field in chunks.flatten()
    )
    sums = zip(*(_resample(*chunk, n_resamples) for chunk in zip(*fields)))
    return pa.StructArray.from_arrays(
        [pa.array(column, pa.list_(pa.float64())) for column in sums],
        ["value", "buyers"],
    )


def _resample(
    values: np.ndarray,
    buyers: np.ndarray,
    counts: np.ndarray,
    n_before: int,
    n_rows: int,
    seed: int,
    n_resamples: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return one chunk's partial sums of values and buyers for each resample."""
    seed, chunk_size = int(seed) % 2**64, int(counts.sum())
    draw_start, draw_end = (
        count_draws_before(position, n_rows, seed, n_resamples)
        for position in (n_before, n_before + chunk_size)
    )
    draw_counts = np.random.default_rng([seed, 1, n_before]).multinomial(
        draw_end - draw_start, counts / chunk_size
    )
    return (draw_counts * values).sum(axis=1), (draw_counts * buyers).sum(axis=1)


def _split_into_chunks(samples: Samples) -> DataFrame:
    """Return one row per chunk, with its distinct rows (``sample``), row offset (``n_before``) and variant totals."""
    keys = samples.variant_keys
    rows = samples.rows.filter("buyers > 0").selectExpr(
        *keys, "double(value) AS value", "double(buyers) AS buyers"
    )
    distinct_rows = materialize(
        rows.groupBy(*keys, "value", "buyers").count(), "distinct-rows"
    )
    variant_totals = distinct_rows.groupBy(*keys).agg(
        F.sum("count").alias("n_rows"),
        F.expr("sum(count * value) / sum(count * buyers) AS per_buyer"),
        F.expr(f"ceil(count(*) / {CHUNK_ROWS}) AS n_chunks"),
    )
    eligible_rows = join_lookup(
        distinct_rows, variant_totals.filter(F.col("n_rows") >= MIN_ROWS), keys
    )
    chunks = materialize(
        eligible_rows.groupBy(
            *variant_totals.columns,
            F.expr("pmod(xxhash64(value, buyers), n_chunks) chunk"),
        ).agg(
            F.sum("count").alias("size"),
            F.expr("sort_array(collect_list(struct(value, buyers, count))) AS sample"),
        ),
        "chunks",
    )
    n_before = F.sum("size").over(Window.partitionBy(*keys).orderBy("chunk")) - F.col(
        "size"
    )
    return chunks.join(
        chunks.select(*keys, "chunk", n_before.alias("n_before")), [*keys, "chunk"]
    )
