"""Bayesian analysis: the posterior probability that each variant has the highest true mean."""

from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Integration bound in standard errors. The posterior mass beyond it is about 1e-9 per tail.
_INTEGRATION_SIGMAS = 6


def probability_of_being_best(
    variants: DataFrame, keys: Sequence[str], n_nodes: int = 500
) -> DataFrame:
    """Compute each variant's ``probability_best`` in experiments with two or more variants, all with a variance.

    True means are modelled as independent normal variables centred on the sample means. The probability that a
    variant exceeds all others is averaged over ``n_nodes`` evenly spaced quantiles of its posterior. The
    integrand is monotonic, so the error is below 1 / ``n_nodes``. The result is deterministic.
    """
    normal = NormalDist()
    nodes = np.array(
        [normal.inv_cdf((node + 0.5) / n_nodes) for node in range(n_nodes)]
    )
    grid = np.linspace(-_INTEGRATION_SIGMAS, _INTEGRATION_SIGMAS, 601)
    cdf = np.array([normal.cdf(z) for z in grid])

    def compute_probabilities(means: np.ndarray, std_errors: np.ndarray) -> np.ndarray:
        has_variance = std_errors > 0
        win_probs = np.zeros(len(means))
        point_masses = means[~has_variance]
        is_candidate = (
            means + _INTEGRATION_SIGMAS * std_errors
            >= (means - _INTEGRATION_SIGMAS * std_errors).max()
        )
        for idx in np.flatnonzero(is_candidate):
            values = means[idx] + std_errors[idx] * nodes
            rival_mask = has_variance & (np.arange(len(means)) != idx)
            joint_cdf = np.interp(
                (values - means[rival_mask, None]) / std_errors[rival_mask, None],
                grid,
                cdf,
            ).prod(axis=0)
            n_tied = (
                1 if has_variance[idx] else np.count_nonzero(point_masses == means[idx])
            )
            win_probs[idx] = (
                joint_cdf * (values >= point_masses.max(initial=-np.inf))
            ).mean() / n_tied
        return win_probs / win_probs.sum()

    @F.pandas_udf("array<double>")
    def probability_best_udf(means: pd.Series, std_errors: pd.Series) -> pd.Series:
        return pd.Series(map(compute_probabilities, means, std_errors))

    estimate_struct = (
        "struct(user_group, value_mean, sqrt(value_variance / n_values) AS std_error)"
    )
    experiments = variants.groupBy(*keys).agg(
        F.expr(f"sort_array(collect_list({estimate_struct})) AS estimate"),
        F.expr("count(*) >= 2 AND min(n_values) >= 2 AS comparable"),
    )
    scored = experiments.where("comparable").withColumn(
        "probability_best",
        probability_best_udf("estimate.value_mean", "estimate.std_error"),
    )
    per_variant = scored.selectExpr(
        *keys, "inline(arrays_zip(estimate, probability_best))"
    )
    return per_variant.select(*keys, "estimate.*", "probability_best")
