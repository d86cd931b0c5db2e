"""Rounding and formatting of doubles. Arguments are column names or short SQL expressions."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLITTER = 2**27 + 1
_MAX_ROUNDABLE_MAGNITUDE = 2**51


def round_half_even(value: str, digits: int) -> Column:
    """Round the double's exact binary value, with ties to even. Never returns negative zero.

    Spark's ``bround`` uses the shortest decimal representation and rounds 2.675 to 2.68, although that
    double is below the midpoint. Scaling can create a false tie through its own rounding error; Dekker's
    exact product recovers that error, whose sign determines the rounding direction.
    """
    x, scale = f"double({value})", f"1e{digits}"
    scaled = f"({x} * {scale})"
    high = f"({x} * {_SPLITTER} - ({x} * {_SPLITTER} - {x}))"
    error = f"({high} * {scale} - {scaled}) + ({x} - {high}) * {scale}"
    return F.expr(f"""
        CASE WHEN abs({scaled}) >= {_MAX_ROUNDABLE_MAGNITUDE} THEN {x}
             WHEN abs({scaled} - rint({scaled})) = 0.5D THEN rint({scaled} + signum({error}) / 4) / {scale}
             ELSE rint({scaled}) / {scale}
        END + 0D""")


def safe_ratio(numerator: str, denominator: str, digits: int) -> Column:
    """Compute a business ratio by scaling, rounding half to even and scaling back; null for a zero denominator."""
    return F.expr(
        f"rint(try_divide(double({numerator}), {denominator}) * 1e{digits}) / 1e{digits} + 0D"
    )


def grouped_text(value: str, digits: int) -> Column:
    """Format with locale-independent thousands separators ('1,234.50'), rounding like :func:`round_half_even`."""
    # Java's formatter rounds the same way, but may misround values below the last displayed digit or print negative zero.
    unit = float(f"1e-{digits}")
    half_unit = float(f"5e-{digits + 1}")
    zero_threshold = (
        half_unit if round(half_unit, digits) else math.nextafter(half_unit, 1)
    )
    x = f"double({value})"
    clamped = f"IF(abs({x}) < {zero_threshold!r}D, 0D, signum({x}) * greatest(abs({x}), {unit!r}D))"
    return F.expr(f"format_number({clamped}, {digits})")


def plain_text(value: str, digits: int) -> Column:
    """Format a number with fixed decimal places and no thousands separators."""
    return F.replace(grouped_text(value, digits), F.lit(","))


def money_text(value: str, digits: int = 2) -> Column:
    """Format an amount as currency, like 'R$ -1,234.50'."""
    return F.concat(F.lit("R$ "), grouped_text(value, digits))


def percent_text(fraction: str, digits: int = 2) -> Column:
    """Format a fraction as a percentage, like '7.25%'."""
    return F.concat(plain_text(f"({fraction}) * 100", digits), F.lit("%"))


def polynomial_sql(coefficients: Sequence[float], x: str) -> str:
    """Build SQL that evaluates a polynomial in ``x`` by Horner's rule. Coefficients start with the constant term."""
    constant, *higher_coeffs = coefficients
    return (
        f"({constant!r}D + {x} * {polynomial_sql(higher_coeffs, x)})"
        if higher_coeffs
        else f"{constant!r}D"
    )
