"""The exact null distribution of the Mann-Whitney U, for one small sample against one of any size.

The number of orderings with U = k is the coefficient of q^k in the Gaussian binomial
prod (1 - q^(n + i)) / (1 - q^i) over i = 1..m. Its numerator has few terms, and its denominator counts
integer partitions, so the cost does not grow with the larger sample.
"""

import math
from collections import Counter
from functools import cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def exact_u_cdf(u: Column, n_small: Column, n_large: Column) -> Column:
    """Return P(U <= u) for two samples without ties, or null if ``u`` is null."""
    return F.arrow_udf(_compute_cdf_batch, DoubleType())(u, n_small, n_large)


def u_cdf(u: int, n_small: int, n_large: int) -> float:
    """Compute P(U <= u), using integer arithmetic until the final division."""
    numerator = Counter({0: 1})
    for exponent in range(n_large + 1, n_large + n_small + 1):
        numerator.subtract(
            {
                power + exponent: coeff
                for power, coeff in numerator.items()
                if power + exponent <= u
            }
        )

    period = math.lcm(*range(1, n_small + 1))
    partition_counts = [1] * min(u + 1, period * (n_small + 1))
    for part in range(1, n_small + 1):
        for size in range(part, len(partition_counts)):
            partition_counts[size] += partition_counts[size - part]

    n_orderings = sum(
        coeff * _extrapolate_partition_count(partition_counts, period, u - power)
        for power, coeff in numerator.items()
    )
    return n_orderings / math.comb(n_small + n_large, n_small)


def _extrapolate_partition_count(
    partition_counts: list[int], period: int, size: int
) -> int:
    """Return the cumulative partition count for any ``size``; entries ``period`` apart lie on one polynomial."""
    if size < len(partition_counts):
        return partition_counts[size]
    steps, residue = divmod(size, period)
    differences, value = partition_counts[residue::period], 0
    for degree in range(len(differences)):
        value += math.comb(steps, degree) * differences[0]
        differences = [
            current - previous
            for previous, current in zip(differences, differences[1:])
        ]
    return value


def _compute_cdf_batch(u: pa.Array, n_small: pa.Array, n_large: pa.Array) -> pa.Array:
    cached_cdf = cache(u_cdf)
    rows = zip(u.to_pylist(), n_small.to_pylist(), n_large.to_pylist())
    return pa.array(
        [None if row[0] is None else cached_cdf(*row) for row in rows], pa.float64()
    )
