"""Per-variant samples for hypothesis tests, with the row as the unit of analysis."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from variantry.scaling.hot_keys import find_hot_keys, join_lookup
from variantry.scaling.ordered import split_ordered_groups
from variantry.scaling.scratch import materialize

NET_REVENUE = "commission - cashback"
QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# Variants are self-joined in blocks of this size to distribute one experiment's pairs across tasks.
PAIR_BLOCK = 128


class Samples:
    """The values of one metric for every variant of every experiment.

    Args:
        observations: typed rows with the ``keys`` and ``user_group`` columns.
        metric: a column name or SQL expression. Rows with a null metric or variant are dropped.
        keys: the columns that identify an experiment.
        sizes: optional precomputed ``n_rows`` per experiment key, which avoids a scan of the observations.
    """

    def __init__(
        self,
        observations: DataFrame,
        metric: str = NET_REVENUE,
        keys: Sequence[str] = ("experiment_id",),
        sizes: DataFrame | None = None,
    ) -> None:
        self.observations = observations
        self.keys = list(keys)
        self.variant_keys = [*keys, "user_group"]
        self.sizes = sizes
        self.rows = observations.withColumn("value", F.expr(metric)).filter(
            "user_group IS NOT NULL AND value IS NOT NULL"
        )

    @cached_property
    def parts(self) -> list[DataFrame]:
        """The values, split for scanning in ascending order. Each row represents ``n_rows`` equal values.

        Skewed experiments are aggregated to one row per variant and distinct value before slicing.
        """
        values = self.rows.selectExpr(*self.variant_keys, "value", "1L AS n_rows")
        hot_keys = find_hot_keys(self.observations, self.keys, self.sizes)
        return split_ordered_groups(
            values, self.keys, ["value"], self._tallied, hot_keys
        )

    def histogram(self) -> "Histogram":
        """Materialize the value counts in one scan, for computations that need multiple passes."""
        return Histogram(materialize(self._tallied(self.rows), "histogram"), self.keys)

    def _tallied(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.variant_keys, "value").agg(F.count("*").alias("n_rows"))


class Histogram:
    """Samples as materialized ``counts``: ``n_rows`` per variant and ``value``, with no nulls.

    Sizes, moments and ranks can all be derived from the counts without rescanning the observations.
    """

    def __init__(
        self, counts: DataFrame, keys: Sequence[str] = ("experiment_id",)
    ) -> None:
        self.counts = counts
        self.keys = list(keys)
        self.variant_keys = [*keys, "user_group"]

    @cached_property
    def parts(self) -> list[DataFrame]:
        """See :attr:`Samples.parts`."""
        hot_keys = find_hot_keys(self.counts, self.keys, sizes=self.counts)
        return split_ordered_groups(
            self.counts, self.keys, ["value"], hot_keys=hot_keys
        )

    def having(self, condition: str) -> "Histogram":
        """Filter to experiments whose ``n_variants`` satisfies the SQL ``condition``, to avoid sorting the rest."""
        experiments = self.counts.groupBy(*self.keys).agg(
            F.count_distinct("user_group").alias("n_variants")
        )
        filtered_counts = join_lookup(
            self.counts, experiments.filter(condition), self.keys, "semi"
        )
        return Histogram(materialize(filtered_counts, "histogram"), self.keys)


def moment_aggregates() -> list[Column]:
    """Return count, sum, mean, variance, min and max of ``value``. Constant samples have a variance of exactly 0."""
    return [
        F.expr(aggregate)
        for aggregate in (
            "count(*) AS n_values",
            "sum(double(value)) AS value_sum",
            "sum(double(value)) / count(*) AS value_mean",
            "CASE WHEN count(*) > 1 THEN IF(min(value) = max(value), 0D, var_samp(value)) END AS value_variance",
            "double(min(value)) AS value_min",
            "double(max(value)) AS value_max",
        )
    ]


def compute_moments(samples: Samples) -> DataFrame:
    """Return one row per variant with its moments, which are sufficient for the parametric tests."""
    return samples.rows.groupBy(*samples.variant_keys).agg(*moment_aggregates())


def compute_daily_sums(samples: Samples) -> DataFrame:
    """Return the count and sum of values per variant and ``obs_date``, including null dates."""
    return samples.rows.groupBy(*samples.variant_keys, "obs_date").agg(
        F.count("*").alias("n_values"),
        F.sum(F.col("value").cast("double")).alias("value_sum"),
    )


def approximate_quantiles(samples: Samples, accuracy: int = 1000) -> DataFrame:
    """Compute each variant's exact min and max, and five quantiles with relative rank error <= 1 / ``accuracy``."""
    summaries = samples.rows.groupBy(*samples.variant_keys).agg(
        F.count("*").alias("n_values"),
        F.min("value").alias("value_min"),
        F.max("value").alias("value_max"),
        F.percentile_approx("value", list(QUANTILES.values()), accuracy).alias(
            "quantiles"
        ),
    )
    quantile_columns = {
        name: F.get("quantiles", position) for position, name in enumerate(QUANTILES)
    }
    return summaries.withColumns(quantile_columns).drop("quantiles")


def variant_number(keys: Sequence[str] = ("experiment_id",)) -> Column:
    """Return each variant's 1-based index in its experiment, ordered by name. Expects one row per variant."""
    return (
        F.row_number()
        .over(Window.partitionBy(*keys).orderBy("user_group"))
        .cast("long")
    )


def best_by(score: str, value: str = "user_group") -> Column:
    """Aggregate to the ``value`` of the variant with the highest non-null ``score``; break ties by ascending name."""
    return F.expr(
        f"min_by({value}, struct(-({score}), user_group)) FILTER (WHERE ({score}) IS NOT NULL)"
    )


def pack_as_struct(variants: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Select the key columns and pack all other columns into the struct ``name``."""
    fields = [column for column in variants.columns if column not in keys]
    return variants.select(*keys, F.struct(*fields).alias(name))


def build_variant_pairs(variants: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all variant pairs per experiment as structs ``a`` and ``b``, with ``group_a`` < ``group_b``.

    The self-join uses only the one-row variant summaries, never the observations.
    """
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    blocks = pack_as_struct(variants, keys, "variant").selectExpr(
        "*",
        f"(row_number() OVER ({partition_clause} ORDER BY variant.user_group) - 1) DIV {PAIR_BLOCK} AS block",
        f"(count(*) OVER ({partition_clause}) - 1) DIV {PAIR_BLOCK} AS last",
    )
    left = blocks.selectExpr(
        *keys,
        "variant AS a",
        "block AS block_a",
        "explode(sequence(block, last)) AS block_b",
    )
    right = blocks.selectExpr(
        *keys,
        "variant AS b",
        "explode(sequence(0, block)) AS block_a",
        "block AS block_b",
    )
    pairs = left.join(right, [*keys, "block_a", "block_b"]).drop("block_a", "block_b")
    return with_group_names(pairs.filter("a.user_group < b.user_group"))


def with_group_names(pairs: DataFrame) -> DataFrame:
    """Add the names of the variants ``a`` and ``b`` as ``group_a`` and ``group_b``."""
    return pairs.selectExpr("*", "a.user_group AS group_a", "b.user_group AS group_b")
