"""Random-effects meta-analysis across experiments, using the Paule-Mandel (1982) estimator."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from variantry.scaling.hot_keys import SkewAwareLookup
from variantry.scaling.scratch import materialize

_TOLERANCE = 1e-11
_MAX_STEPS = 100


def pool_effects(effects: DataFrame, key: str) -> DataFrame:
    """Estimate the pooled effect from ``effect`` and ``variance`` for each ``key`` with at least two rows.

    The between-experiment variance ``tau2`` is the value at which the weighted sum of squares Q equals its
    degrees of freedom. 1 / Q is concave and nearly linear in tau2, so Newton's method converges from 0 in
    a few iterations without overshooting. Each iteration is a single aggregation over all keys.
    """
    effects = materialize(effects.select(key, "effect", "variance"), "effects")
    effects_with_fit = effects.selectExpr("*", "0D AS tau2", "0D AS centre")
    for _ in range(_MAX_STEPS):
        fit = SkewAwareLookup(_newton_step(effects_with_fit, key), [key])
        if fit.table.filter("next_tau2 > tau2").isEmpty():
            return fit.table.drop("next_tau2")
        effects_with_fit = fit.join(effects).selectExpr(
            *effects.columns, "next_tau2 AS tau2", "pooled_effect AS centre"
        )
    raise ArithmeticError(
        f"The between-experiment variance did not settle in {_MAX_STEPS} steps."
    )


def _newton_step(effects_with_fit: DataFrame, key: str) -> DataFrame:
    """Compute the fit at ``tau2`` and the next iterate. Sums are centred on the previous estimate, ``centre``."""
    terms = effects_with_fit.selectExpr(
        key, "tau2", "centre", "1 / (variance + tau2) AS w", "effect - centre AS x"
    )
    shift = "(sum(w * x) / sum(w))"
    sums = terms.groupBy(key, "tau2", "centre").agg(
        F.count("*").alias("n_effects"),
        F.sum("w").alias("weight"),
        F.expr(f"{shift} AS shift"),
        F.expr(f"sum(w * x * x) - {shift} * sum(w * x) AS q"),
        F.expr(
            f"sum(w * w * x * x) - 2 * {shift} * sum(w * w * x) + pow({shift}, 2) * sum(w * w) AS q_decline"
        ),
    )
    q_residual = "(q / (n_effects - 1) - 1)"
    return sums.filter("n_effects >= 2").selectExpr(
        key,
        "n_effects",
        "tau2",
        "centre + shift AS pooled_effect",
        "1 / sqrt(weight) AS std_error",
        f"tau2 + IF({q_residual} > {_TOLERANCE}, {q_residual} * q / q_decline, 0) AS next_tau2",
    )
