"""Tests for rounding, formatting and distribution functions."""

import math
import random
from itertools import combinations
from statistics import NormalDist

import pytest

from tests.brute_force import distributions as brute
from variantry.functions import distributions, numbers, text
from variantry.functions.exact_u import u_cdf


def evaluate(spark, schema, rows, column):
    return [
        row[0] for row in spark.createDataFrame(rows, schema).select(column).collect()
    ]


@pytest.mark.parametrize("digits", [0, 2, 4, 6])
def test_rounding_uses_exact_binary_value(spark, digits):
    near_ties = [k / 10 ** (digits + 1) for k in range(-2995, 3000, 10)]
    values = [
        *near_ties,
        *(random.Random(k).uniform(-1e6, 1e6) for k in range(100)),
        2.675,
        -1e-9,
        1e15 + 1,
    ]
    rows = [(value,) for value in values]
    assert evaluate(spark, "x double", rows, numbers.round_half_even("x", digits)) == [
        round(x, digits) for x in values
    ]
    assert evaluate(spark, "x double", rows, numbers.grouped_text("x", digits)) == [
        f"{x:z,.{digits}f}" for x in values
    ]


def test_title_case_and_strip_handle_unicode(spark):
    texts = [
        "app-2x oLÁ",
        "d'água ǆem",
        " \t x  y \n",
        "中文b",
        "ßa",
        "",
        " " * 50_000 + "a" + " " * 50_000 + "b",
    ]
    rows = [(value,) for value in texts]
    assert evaluate(spark, "t string", rows, text.title_case("t")) == [
        value.title() for value in texts
    ]
    assert evaluate(spark, "t string", rows, text.strip("t")) == [
        value.strip() for value in texts
    ]


def test_normal_quantile_in_all_three_regions(spark):
    probabilities = [
        1e-300,
        1e-20,
        1e-11,
        1e-5,
        0.074,
        0.076,
        0.3,
        0.5,
        0.9,
        0.99,
        1 - 1e-13,
    ]
    df = spark.createDataFrame([(p,) for p in probabilities], "p double")
    quantiles = [
        row.z for row in distributions.with_normal_quantile(df, "z", "p").collect()
    ]
    assert quantiles == pytest.approx(
        [NormalDist().inv_cdf(p) for p in probabilities], rel=1e-14
    )


@pytest.mark.parametrize("probability", [0.8, 0.975, 0.9995])
def test_student_quantile_within_and_beyond_lookup_table(spark, probability):
    degrees = [1, 2, 3, 10, 199, 200, 201, 5000]
    quantiles = evaluate(
        spark,
        "df long",
        [(df,) for df in degrees],
        distributions.student_quantile(probability, "df"),
    )
    assert quantiles == pytest.approx(
        [brute.student_quantile(probability, df) for df in degrees], rel=1e-8
    )


def test_f_survival_preserves_precision_for_small_probabilities(spark):
    rows = [(300.0, 10.0), (300.0, 1e7), (300.0, 1e7 + 1), (3.0, 1e12), (0.0, 5.0)]
    closed_form = [math.exp(-df / 2 * math.log1p(2 * f / df)) for f, df in rows]
    p_values = evaluate(
        spark, "f double, df double", rows, distributions.f_survival("f", "2", "df")
    )
    assert p_values == pytest.approx(closed_form, rel=1e-7, abs=0)


def test_student_p_value_converges_to_normal_and_propagates_nulls(spark):
    rows = [(1.96, 3e11), (None, 5.0), (1.0, None)]
    p_values = evaluate(
        spark,
        "t double, df double",
        rows,
        distributions.student_two_sided_p_value("t", "df"),
    )
    assert p_values == [
        pytest.approx(2 * brute.normal_survival(1.96), rel=1e-9),
        None,
        None,
    ]


def test_exact_u_matches_full_enumeration():
    u_values = [sum(ranks) - 6 for ranks in combinations(range(11), 4)]
    for u in range(29):
        assert u_cdf(u, 4, 7) == pytest.approx(
            sum(value <= u for value in u_values) / len(u_values)
        )


@pytest.mark.parametrize("n_small", [1, 3, 8])
def test_exact_u_beyond_the_tabulated_range(n_small):
    counts = brute.u_counts(n_small, 2500)
    for u in (0, 17, 1000 * n_small + 1, 1250 * n_small):
        assert u_cdf(u, n_small, 2500) == pytest.approx(
            counts[: u + 1].sum() / counts.sum(), rel=1e-10, abs=0
        )


def test_exact_u_is_symmetric_for_very_large_sample():
    assert u_cdf(3 * 10**9, 8, 10**9) + u_cdf(
        5 * 10**9 - 1, 8, 10**9
    ) == pytest.approx(1)
