"""The Shapiro-Wilk test, computed as a single aggregation over order statistics.

W is based on a weighted sum of the sorted sample. Royston's weights are proportional to the normal scores,
except for the two outermost on each side, so six aggregates per variant determine W and samples never
need to be collected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from variantry.functions.distributions import normal_survival, with_normal_quantile
from variantry.functions.numbers import polynomial_sql, round_half_even
from variantry.operators.statistics.ranks import order_statistics
from variantry.operators.statistics.samples import Samples
from variantry.scaling.ordered import union_parts

MIN_SAMPLE_SIZE = 8
MAX_CALIBRATED_SAMPLE_SIZE = 5000

# Polynomial coefficients from Royston (1995), algorithm AS R94, constant term first.
# Corrections to the two outermost weights, in 1 / sqrt(n):
_OUTER_WEIGHT = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
_SECOND_WEIGHT = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
# Normalising transform of W for n <= 11, in n:
_SMALL_BOUND = (-2.273, 0.459)
_SMALL_MEAN = (0.5440, -0.39978, 0.025054, -0.0006714)
_SMALL_LOG_SD = (1.3822, -0.77857, 0.062767, -0.0020322)
# Normalising transform of W for n > 11, in ln(n):
_LARGE_MEAN = (-1.5861, -0.31082, -0.083751, 0.0038915)
_LARGE_LOG_SD = (-0.4803, -0.082676, 0.0030302)


def with_normal_scores(ordered: DataFrame) -> DataFrame:
    """Add Blom's ``normal_score`` to order statistics. The scores are exactly symmetric around zero."""
    tail_prob = F.expr(
        "(least(order_no, sample_size + 1 - order_no) - 0.375D) / (sample_size + 0.25D)"
    )
    scored = with_normal_quantile(
        ordered.withColumn("tail", tail_prob), "lower_score", "tail"
    )
    signed_score = F.expr(
        "IF(2 * order_no > sample_size + 1, -lower_score, lower_score)"
    )
    return scored.withColumn("normal_score", signed_score).drop("tail", "lower_score")


def compute_qq_points(samples: Samples) -> DataFrame:
    """Return normal Q-Q plot points for each non-constant variant that meets the minimum sample size."""
    ordered = union_parts(
        order_statistics(part, samples.variant_keys) for part in samples.parts
    )
    eligible = ordered.filter(
        f"sample_size >= {MIN_SAMPLE_SIZE} AND sample_min < sample_max"
    )
    return with_normal_scores(eligible).select(
        *samples.variant_keys, "order_no", "value", "normal_score"
    )


def shapiro_aggregates() -> list[Column]:
    """Return the aggregates over a variant's scored order statistics that :func:`with_normality` requires."""

    def value_at(position: str, column: str) -> str:
        return f"max(double({column})) FILTER (WHERE order_no = {position})"

    return [F.expr(f"""struct(
        sum(normal_score * normal_score) AS score_squares,
        sum(normal_score * (value - sample_min)) FILTER (WHERE order_no > 2 AND order_no < sample_size - 1)
            AS inner_product,
        {value_at("sample_size", "normal_score")} AS outer_score,
        {value_at("sample_size - 1", "normal_score")} AS second_score,
        {value_at("sample_size", "value")} - {value_at("1", "value")} AS outer_range,
        {value_at("sample_size - 1", "value")} - {value_at("2", "value")} AS second_range
    ) AS sums""")]


def with_normality(variants: DataFrame, alpha: float) -> DataFrame:
    """Add the ``normality`` struct, computed from each variant's moments and :func:`shapiro_aggregates`.

    Samples that are too small or constant get a ``note`` instead of a test result and are marked non-normal.
    """

    def weight_sql(score: str, correction_coeffs: tuple) -> str:
        corrected = f"{score} / sqrt(sums.score_squares) + {polynomial_sql(correction_coeffs, 'pow(n_values, -0.5D)')}"
        return f"CASE WHEN note IS NULL THEN {corrected} END"

    def z_score_sql(
        value: str, mean_coeffs: tuple, log_sd_coeffs: tuple, x: str
    ) -> str:
        return f"({value} - {polynomial_sql(mean_coeffs, x)}) / exp({polynomial_sql(log_sd_coeffs, x)})"

    note = f"CASE WHEN n_values < {MIN_SAMPLE_SIZE} THEN 'too_small' WHEN value_min = value_max THEN 'zero_variance' END"
    inner_scale = """sqrt(try_divide(
        1 - 2 * (pow(outer_weight, 2) + pow(second_weight, 2)),
        sums.score_squares - 2 * (pow(sums.outer_score, 2) + pow(sums.second_score, 2))))"""
    weighted_sum = f"outer_weight * sums.outer_range + second_weight * sums.second_range + {inner_scale} * sums.inner_product"
    log_one_minus_w = "ln(greatest(1 - w, 1e-300))"
    small_n_transform = (
        f"-ln({polynomial_sql(_SMALL_BOUND, 'n_values')} - {log_one_minus_w})"
    )
    z = f"""
        CASE WHEN w IS NULL THEN NULL
             WHEN n_values <= 11 THEN {z_score_sql(small_n_transform, _SMALL_MEAN, _SMALL_LOG_SD, "n_values")}
             ELSE {z_score_sql(log_one_minus_w, _LARGE_MEAN, _LARGE_LOG_SD, "ln(n_values)")}
        END"""
    test_results = (
        variants.selectExpr("*", f"{note} AS note")
        .selectExpr(
            "*",
            f"{weight_sql('sums.outer_score', _OUTER_WEIGHT)} AS outer_weight",
            f"{weight_sql('sums.second_score', _SECOND_WEIGHT)} AS second_weight",
        )
        .selectExpr(
            "*",
            f"try_divide(pow({weighted_sum}, 2), value_variance * (n_values - 1)) AS w",
        )
        .selectExpr("*", f"{z} AS z")
        .withColumn("p", normal_survival("z"))
    )
    normality = F.struct(
        round_half_even("w", 6).alias("statistic"),
        round_half_even("p", 6).alias("p_value"),
        F.expr(f"(p > {alpha}D) IS TRUE").alias("is_normal"),
        F.col("note"),
        F.expr(f"n_values > {MAX_CALIBRATED_SAMPLE_SIZE}").alias("large_sample"),
    )
    return test_results.select(
        *variants.drop("sums").columns, normality.alias("normality")
    )
