"""Reference distribution functions, computed by numerical integration of the densities."""

import math
from functools import cache

import numpy as np


def integrate(integrand, low, high, steps=4000):
    """Integrate ``integrand`` from ``low`` to ``high`` using Simpson's rule."""
    values = integrand(np.linspace(low, high, steps + 1))
    return (
        float(values[0:-1:2].sum() + 4 * values[1::2].sum() + values[2::2].sum())
        * (high - low)
        / steps
        / 3
    )


def normal_survival(z):
    return math.erfc(z / math.sqrt(2)) / 2


def f_survival(f, df_num, df_denom):
    scale = 2 * math.exp(
        math.lgamma((df_num + df_denom) / 2)
        - math.lgamma(df_num / 2)
        - math.lgamma(df_denom / 2)
    )
    angle = math.atan(math.sqrt(df_num * f / df_denom))
    return max(
        0.0,
        1
        - scale
        * integrate(
            lambda x: np.sin(x) ** (df_num - 1) * np.cos(x) ** (df_denom - 1), 0, angle
        ),
    )


def chi_square_survival(x, df):
    scale = 2 ** (1 - df / 2) / math.gamma(df / 2)
    return max(
        0.0,
        1
        - scale
        * integrate(
            lambda u: u ** (df - 1) * np.exp(-u * u / 2), 0, min(math.sqrt(x), 20)
        ),
    )


def bisect(is_too_low, low, high):
    """Find the point between ``low`` and ``high`` at which ``is_too_low`` becomes false."""
    for _ in range(80):
        mid = (low + high) / 2
        low, high = (mid, high) if is_too_low(mid) else (low, mid)
    return low


@cache
def student_quantile(probability, df):
    return bisect(lambda t: f_survival(t * t, 1, df) / 2 > 1 - probability, 0, 1000)


@cache
def u_counts(n_small, n_large):
    """Return the number of rank assignments for each Mann-Whitney U value by counting rank subsets by their sum."""
    n_ranks = n_small + n_large
    counts = np.zeros((n_small + 1, n_small * n_ranks + 1))
    counts[0, 0] = 1
    for rank in range(1, n_ranks + 1):
        counts[1:, rank:] += counts[:-1, :-rank].copy()
    return counts[n_small, n_small * (n_small + 1) // 2 :]
