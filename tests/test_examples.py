"""Small worked examples whose expected values can be checked by hand."""

from datetime import date

import pytest

from tests.support import assert_rows_equal
from variantry.functions.cells import CELLS
from variantry.operators import preparation, validation
from variantry.operators.analysis import Analysis
from variantry.plans.validated import ValidatedAnalysis

VALID_ROW = dict(
    zip(CELLS, ["2025-03-01", "A", "Loja", "8", "R$ 1.200", "R$ 300", "R$ 12.000"])
)


def create_raw_rows_df(spark, *experiments):
    """Build raw rows for experiments numbered from 0, each given as a list of ``VALID_ROW`` overrides."""
    rows = [
        (i, *(VALID_ROW | overrides).values())
        for i, experiment in enumerate(experiments)
        for overrides in experiment
    ]
    return spark.createDataFrame(
        rows, f"experiment_id long, {' string, '.join(CELLS)} string"
    )


def test_each_validation_check_in_isolation(spark):
    variant_b = {"user_group": "B"}
    cases = [
        ([{}, variant_b], None),
        ([{}], ("too_few_groups", "error", 1)),
        ([{"partner": "Outra"}, variant_b], ("partner_count", "error", 2)),
        ([{"buyers": "N/A"}, variant_b], ("missing_buyers", "error", 1)),
        ([{"buyers": "-3"}, variant_b], ("negative_buyers", "error", 1)),
        ([{"buyers": "oito"}, variant_b], ("bad_buyers", "error", 1)),
        ([{"date_text": "2025-02-29"}, variant_b], ("bad_date", "error", 1)),
        ([{"cashback": "R$ 3,50"}, variant_b], ("bad_cashback", "error", 1)),
        ([{}, {}, {}, variant_b], ("duplicate_rows", "warning", 2)),
    ]
    raw_df = create_raw_rows_df(spark, *(overrides for overrides, _ in cases))
    checked_df = validation.with_warnings(
        validation.check_experiments(validation.with_cell_errors(raw_df)), raw_df
    )
    expected = [
        (experiment_id, *finding)
        for experiment_id, (_, finding) in enumerate(cases)
        if finding
    ]
    assert sorted(validation.findings(checked_df).collect()) == expected
    assert sorted(validation.get_valid_experiments(checked_df).collect()) == [
        (0,),
        (8,),
    ]


def test_distinct_rows_with_same_concatenated_values_are_not_duplicates(spark):
    overrides = [
        {"user_group": name, "partner": partner}
        for name, partner in [("A", "B"), ("AB", None), (None, "AB")]
    ]
    assert validation.find_duplicate_rows(
        create_raw_rows_df(spark, overrides)
    ).isEmpty()


def test_preparation_casts_columns_and_adds_ratios(spark):
    assert_rows_equal(
        preparation.with_row_ratios(
            preparation.cast_columns(create_raw_rows_df(spark, [{}]))
        ),
        [
            {
                "experiment_id": 0,
                "obs_date": date(2025, 3, 1),
                "user_group": "A",
                "partner": "Loja",
                "buyers": 8,
                "commission": 1200,
                "cashback": 300,
                "total_sales": 12000,
                "net_revenue": 900,
                "sales_per_buyer": 1500,
                "commission_per_buyer": 150,
                "cashback_per_buyer": 37.5,
                "net_revenue_per_buyer": 112.5,
                "commission_pct": 0.1,
                "cashback_pct": 0.25,
                "net_margin": 0.075,
            }
        ],
    )


def test_analysis_end_to_end(spark):
    samples = {"lean": [50, 60, 70, 80], "rich": [10, 20, 30, 40]}
    rows = [
        (1, name, 5, net + 100, 100, 1000)
        for name, sample in samples.items()
        for net in sample
    ]
    columns = [
        "experiment_id",
        "user_group",
        "buyers",
        "commission",
        "cashback",
        "total_sales",
    ]
    analysis = Analysis(spark.createDataFrame(rows, columns))

    metrics = analysis.metrics.filter("user_group = 'lean'").first()
    assert (
        metrics.total_net_revenue,
        metrics.net_revenue_per_buyer,
        metrics.net_margin,
    ) == (260, 13, 0.065)
    assert metrics.std_net_revenue == pytest.approx((500 / 3) ** 0.5)

    # Four values are too few for a normality test. Of the 70 ways to split eight ranks, 2 are this extreme.
    test = analysis.inference.headline_tests().first()
    assert (test.test_method, test.statistic, test.p_value) == (
        "mann_whitney",
        16,
        round(2 / 70, 6),
    )
    assert (test.mean_difference, test.ci_lower, test.ci_upper, test.effect_d) == (
        40,
        17.66,
        62.34,
        3.0984,
    )

    result = analysis.results.first()
    assert (result.winning_variant, result.recommendation, result.confidence) == (
        "lean",
        "scale_treatment",
        0.9714,
    )


def test_numeric_overflow_does_not_affect_other_experiments(spark):
    def build_experiment(format_amount):
        return [
            {"user_group": name, "commission": format_amount(n)}
            for name in "ABC"
            for n in range(ord(name), 80)
        ]

    # Deliberately corrupt amounts: the second formatter overflows the variance, the third overflows a double.
    amount_formatters = [
        "R$ {}".format,
        lambda n: f"R$ {n}" + "0" * 200,
        lambda n: "R$ " + "9" * 4 * n,
    ]
    raw_df = create_raw_rows_df(spark, *map(build_experiment, amount_formatters))
    results = (
        ValidatedAnalysis(raw_df, raw_df)
        .report_contents()
        .orderBy("experiment_id")
        .collect()
    )
    assert (
        len(results) == 3
        and results[0].winner_net_revenue == sum(range(67, 80)) - 13 * 300
    )
