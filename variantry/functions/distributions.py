"""Survival functions and quantiles for the statistical tests, evaluated in the JVM.

Survival functions call the special functions in Apache Commons Math, which ships with every Spark distribution.
Upper tails are computed directly so that very small p-values keep their precision. Arguments are
column names or short SQL expressions; nulls propagate.
"""

import math
from functools import cache
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from variantry.functions.numbers import polynomial_sql

# Numerator and denominator coefficients for the normal quantile, constant term first: Wichura (1988), algorithm AS 241.
_QUANTILE_CENTRAL_COEFFS = (
    (
        3.387132872796366608,
        133.14166789178437745,
        1971.5909503065514427,
        13731.693765509461125,
        45921.953931549871457,
        67265.770927008700853,
        33430.575583588128105,
        2509.0809287301226727,
    ),
    (
        1.0,
        42.313330701600911252,
        687.1870074920579083,
        5394.1960214247511077,
        21213.794301586595867,
        39307.89580009271061,
        28729.085735721942674,
        5226.495278852854561,
    ),
)
_QUANTILE_TAIL_COEFFS = (
    (
        1.42343711074968357734,
        4.6303378461565452959,
        5.7694972214606914055,
        3.64784832476320460504,
        1.27045825245236838258,
        0.24178072517745061177,
        0.0227238449892691845833,
        7.7454501427834140764e-4,
    ),
    (
        1.0,
        2.05319162663775882187,
        1.6763848301838038494,
        0.68976733498510000455,
        0.14810397642748007459,
        0.0151986665636164571966,
        5.475938084995344946e-4,
        1.05075007164441684324e-9,
    ),
)
_QUANTILE_FAR_TAIL_COEFFS = (
    (
        6.6579046435011037772,
        5.4637849111641143699,
        1.7848265399172913358,
        0.29656057182850489123,
        0.026532189526576123093,
        0.0012426609473880784386,
        2.71155556874348757815e-5,
        2.01033439929228813265e-7,
    ),
    (
        1.0,
        0.59983220655588793769,
        0.13692988092273580531,
        0.0148753612908506148525,
        7.868691311456132591e-4,
        1.8463183175100546818e-5,
        1.4215117583164458887e-7,
        2.04426310338993978564e-15,
    ),
)

_MAX_TABULATED_DF = 200
_CHI_SQUARE_LIMIT_DF = 10_000_000


def normal_survival(z: str) -> Column:
    """Return P(Z > z) for a standard normal Z."""
    return _call_special_function("Erf", "erfc", f"({z}) / sqrt(2)") / 2


def chi_square_survival(x: str, dof: str) -> Column:
    """Return P(X > x) for a chi-square variable."""
    return _call_special_function(
        "Gamma", "regularizedGammaQ", f"({dof}) / 2", f"({x}) / 2"
    )


def f_survival(f: str, dof_num: str, dof_denom: str) -> Column:
    """Return P(F > f) for the F-distribution.

    For very large degrees of freedom, the incomplete beta argument is too close to 1 to represent as a double.
    Bartlett's chi-square approximation is more accurate there, as its error falls with their square.
    """
    odds = f"try_divide(double({dof_num}) * ({f}), {dof_denom})"
    chi_square_tail = chi_square_survival(
        f"(({dof_denom}) + ({dof_num}) / 2 - 1) * log1p({odds})", dof_num
    )
    beta_tail = _call_special_function(
        "Beta",
        "regularizedBeta",
        f"1 / (1 + {odds})",
        f"({dof_denom}) / 2",
        f"({dof_num}) / 2",
    )
    return F.when(
        F.expr(f"({dof_denom}) > {_CHI_SQUARE_LIMIT_DF}"), chi_square_tail
    ).otherwise(beta_tail)


def student_two_sided_p_value(t: str, dof: str) -> Column:
    """Return P(|T| > |t|) for Student's t; ``dof`` may be fractional."""
    return f_survival(f"({t}) * ({t})", "1", dof)


def student_quantile(probability: float, dof: str) -> Column:
    """Return the Student's t quantile for a fixed ``probability`` of at least 0.5 and an integer ``dof``.

    Small degrees of freedom use a lookup table; larger ones use the Cornish-Fisher series, accurate to ten digits.
    """
    z = NormalDist().inv_cdf(probability)
    coefficients = (
        z,
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
        (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160,
    )
    quantiles_sql = ", ".join(
        f"{quantile!r}D" for quantile in _build_student_quantile_table(probability)
    )
    return F.expr(f"""
        CASE WHEN ({dof}) > {_MAX_TABULATED_DF} THEN {polynomial_sql(coefficients, f"try_divide(1D, {dof})")}
             WHEN ({dof}) >= 1 THEN element_at(array({quantiles_sql}), int({dof}))
        END""")


def with_normal_quantile(df: DataFrame, output_col: str, probability: str) -> DataFrame:
    """Add ``output_col`` with the standard normal quantile of the ``probability`` column, accurate to 16 digits."""

    def build_rational_sql(coefficients: tuple, x: str) -> str:
        return f"{polynomial_sql(coefficients[0], x)} / {polynomial_sql(coefficients[1], x)}"

    offset = f"({probability} - 0.5D)"
    is_central = f"abs({offset}) <= 0.425D"
    tail_argument = f"sqrt(-ln(least({probability}, 1 - {probability})))"
    quantile_sql = f"""
        CASE WHEN {is_central} THEN {offset} * {build_rational_sql(_QUANTILE_CENTRAL_COEFFS, "argument")}
             WHEN argument <= 5 THEN signum({offset}) * {build_rational_sql(_QUANTILE_TAIL_COEFFS, "(argument - 1.6D)")}
             ELSE signum({offset}) * {build_rational_sql(_QUANTILE_FAR_TAIL_COEFFS, "(argument - 5)")}
        END"""
    prepared_df = df.withColumn(
        "argument",
        F.expr(f"IF({is_central}, 0.180625D - {offset} * {offset}, {tail_argument})"),
    )
    return prepared_df.withColumn(output_col, F.expr(quantile_sql)).drop("argument")


def _call_special_function(class_name: str, method: str, *args: str) -> Column:
    values = [f"double({arg})" for arg in args]
    all_not_null = " AND ".join(f"{value} IS NOT NULL" for value in values)
    call_sql = f"java_method('org.apache.commons.math3.special.{class_name}', '{method}', {', '.join(values)})"
    return F.expr(f"CASE WHEN {all_not_null} THEN nanvl(double({call_sql}), NULL) END")


@cache
def _build_student_quantile_table(probability: float) -> list[float]:
    """Compute Student's t quantiles for 1 to ``_MAX_TABULATED_DF`` degrees of freedom.

    With t = sqrt(dof) tan(angle), the density is proportional to cos(angle)^(dof - 1). It is integrated by
    Gauss-Legendre quadrature, and the angle is found by bisection.
    """
    dof = np.arange(1, _MAX_TABULATED_DF + 1)
    total_area = np.array(
        [
            math.sqrt(math.pi) * math.exp(math.lgamma(v / 2) - math.lgamma((v + 1) / 2))
            for v in dof
        ]
    )
    nodes, weights = np.polynomial.legendre.leggauss(48)
    angle = np.full(len(dof), math.pi / 4)
    for step in math.pi / 8 / 2.0 ** np.arange(54):
        density = np.cos(np.outer(angle, (nodes + 1) / 2)) ** (dof[:, None] - 1)
        area = (density * weights).sum(axis=1) * angle / 2
        angle += np.where(area / total_area < probability - 0.5, step, -step)
    return (np.sqrt(dof) * np.tan(angle)).tolist()
