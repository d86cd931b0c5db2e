"""Check the assumptions behind totals and hypothesis tests: no extreme outliers and equal variance across variants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from variantry.operators.statistics.normality import MIN_SAMPLE_SIZE
from variantry.operators.statistics.omnibus import anova
from variantry.operators.statistics.ranks import exact_quantiles
from variantry.operators.statistics.samples import Samples
from variantry.scaling.hot_keys import join_lookup

# Tukey's outer fences lie this many interquartile ranges below Q1 and above Q3.
IQR_MULTIPLIER = 3.0


def with_outlier_flags(
    samples: Samples, iqr_multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return the sample rows with their variant's ``lower_fence`` and ``upper_fence``, and an ``is_outlier`` flag.

    Variants with too few values or a zero interquartile range have null fences and no outliers.
    """
    quartiles = exact_quantiles(samples, q1=0.25, q3=0.75).filter(
        f"n_values >= {MIN_SAMPLE_SIZE} AND q1 < q3"
    )
    fence_offset = iqr_multiplier * (F.col("q3") - F.col("q1"))
    fences = quartiles.select(
        *samples.variant_keys,
        (F.col("q1") - fence_offset).alias("lower_fence"),
        (F.col("q3") + fence_offset).alias("upper_fence"),
    )
    with_fences = join_lookup(samples.rows, fences, samples.variant_keys, "left")
    return with_fences.withColumn(
        "is_outlier", F.expr("(value NOT BETWEEN lower_fence AND upper_fence) IS TRUE")
    )


def brown_forsythe(samples: Samples) -> DataFrame:
    """Run the Brown-Forsythe (1974) equal variance test: ``anova`` on absolute deviations from each variant's median."""
    medians = exact_quantiles(samples, median=0.5).drop("n_values")
    with_medians = join_lookup(samples.rows, medians, samples.variant_keys)
    return anova(Samples(with_medians, "abs(value - median)", samples.keys))
