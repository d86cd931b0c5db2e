"""Check hypothesis tests and estimates against brute-force implementations and published values."""

import math
from operator import itemgetter
from statistics import variance

import numpy as np
import pytest

from tests.brute_force import experiments as brute
from tests.brute_force.experiments import compare_variant_pairs, map_experiments
from tests.facts import QUANTILES
from tests.support import TINY_LIMITS, assert_rows_equal, collect, group_rows, settings
from variantry.operators.statistics import bootstrap
from variantry.operators.statistics.inference import Inference
from variantry.operators.statistics.samples import Samples
from variantry.queries import comparisons, variants


def create_samples(spark, **values_by_group):
    rows = [
        (1, name, float(value))
        for name, sample in values_by_group.items()
        for value in sample
    ]
    return Samples(
        spark.createDataFrame(
            rows, "experiment_id long, user_group string, amount double"
        ),
        "amount",
    )


@pytest.mark.parametrize(
    "query, compare",
    [
        (comparisons.welch_t_tests, brute.welch),
        (comparisons.mann_whitney_tests, brute.mann_whitney),
        (comparisons.mean_difference_intervals, brute.interval),
    ],
)
def test_pairwise_comparisons(spark, tables, query, compare):
    assert_rows_equal(
        query(spark, tables.folder),
        map_experiments(
            tables, lambda samples: compare_variant_pairs(samples, compare)
        ),
    )


@pytest.mark.parametrize(
    "query, test",
    [
        (comparisons.anova_tests, brute.anova),
        (comparisons.kruskal_wallis_tests, brute.kruskal_wallis),
    ],
)
def test_omnibus_tests(spark, tables, query, test):
    assert_rows_equal(
        query(spark, tables.folder),
        map_experiments(tables, lambda samples: test(*samples.values()), 2),
    )


def test_normality(spark, tables):
    def compute_normality(samples):
        return [
            {"user_group": name, **brute.shapiro_wilk(sample)}
            for name, sample in samples.items()
        ]

    assert_rows_equal(
        comparisons.normality_tests(spark, tables.folder),
        map_experiments(tables, compute_normality),
    )


def test_shapiro_wilk_matches_published_example_at_any_scale_or_shift(spark):
    weights = np.array([148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236])
    samples = create_samples(
        spark, pounds=weights, kilos=weights * 0.4536, shifted=weights + 1e9
    )
    results = {
        (row.statistic, row.p_value, row.is_normal)
        for row in Inference(samples).normality_tests().collect()
    }
    assert results == {(0.788815, 0.006704, False)}


def test_normal_quantile_points(spark, tables):
    def compute_qq_points(samples):
        return [
            {
                "user_group": name,
                "order_no": order_no,
                "net_revenue": value,
                "normal_score": score,
            }
            for name, sample in samples.items()
            if len(sample) >= 8 and len(set(sample)) > 1
            for order_no, (value, score) in enumerate(
                zip(sorted(sample), brute.normal_scores(len(sample))), 1
            )
        ]

    assert_rows_equal(
        variants.normal_quantile_points(spark, tables.folder),
        map_experiments(tables, compute_qq_points),
    )


def test_hypothesis_test_selection(spark, tables):
    assert_rows_equal(
        comparisons.choose_tests(spark, tables.folder),
        map_experiments(tables, brute.plan),
    )


def test_headline_tests(spark, tables):
    expected = list(map_experiments(tables, brute.headline, 2))
    assert {row["test_method"] for row in expected} == {
        "welch",
        "mann_whitney",
        "anova",
        "kruskal_wallis",
    }
    assert_rows_equal(comparisons.headline_tests(spark, tables.folder), expected)


def test_two_variant_tests(spark, tables):
    expected = [
        row
        for row in map_experiments(tables, brute.headline, 2)
        if row["n_variants"] == 2
    ]
    assert_rows_equal(comparisons.two_variant_tests(spark, tables.folder), expected)


def test_bonferroni_pairs(spark, tables):
    assert_rows_equal(
        comparisons.bonferroni_pairs(spark, tables.folder),
        map_experiments(tables, brute.bonferroni, 2),
    )


def test_each_metric_is_tested_separately(spark, tables):
    metrics = {
        name: itemgetter(name)
        for name in ("buyers", "total_sales", "commission", "cashback")
    }
    expected = [
        {"experiment_id": experiment_id, "metric": name, **brute.headline(samples)}
        for name, metric in (metrics | {"net_revenue": brute.net_revenue}).items()
        for experiment_id, samples in brute.group_samples(
            tables.rows("variant_days"), metric
        ).items()
        if len(samples) >= 2
    ]
    assert_rows_equal(comparisons.multi_metric_tests(spark, tables.folder), expected)


def test_approximate_quantiles_are_sample_values_within_rank_tolerance(spark, tables):
    experiments = brute.feed_experiments(tables)
    result = collect(variants.approx_revenue_quantiles(spark, tables.folder))
    assert len(result) == sum(map(len, experiments.values()))
    for row in result:
        sample = sorted(experiments[row["experiment_id"]][row["user_group"]])
        assert (row["n_values"], row["value_min"], row["value_max"]) == (
            len(sample),
            sample[0],
            sample[-1],
        )
        for name, quantile in QUANTILES.items():
            rank_errors = [
                abs(rank - quantile * len(sample))
                for rank, value in enumerate(sample, 1)
                if value == row[name]
            ]
            assert min(rank_errors) <= 0.002 * len(sample) + 1


def test_approximate_superiority_is_close_to_exact_probability(spark, tables):
    key_columns = ("experiment_id", "group_a", "group_b", "n_a", "n_b")
    exact = group_rows(
        map_experiments(
            tables, lambda samples: compare_variant_pairs(samples, brute.mann_whitney)
        ),
        *key_columns,
    )
    result = group_rows(
        collect(comparisons.approx_rank_effects(spark, tables.folder)), *key_columns
    )
    assert result.keys() == exact.keys()
    for key, [row] in result.items():
        assert row["superiority"] == pytest.approx(
            exact[key][0]["statistic"] / row["n_a"] / row["n_b"], abs=1 / 256
        )


def test_probability_of_being_best_matches_simulation(spark, tables):
    rng = np.random.default_rng(1)
    result = group_rows(
        collect(comparisons.probability_best_variant(spark, tables.folder)),
        "experiment_id",
    )
    eligible_experiments = {
        experiment_id: samples
        for experiment_id, samples in brute.feed_experiments(tables).items()
        if len(samples) >= 2 and min(map(len, samples.values())) >= 2
    }
    assert result.keys() == eligible_experiments.keys()
    for experiment_id, samples in eligible_experiments.items():
        rows = sorted(result[experiment_id], key=itemgetter("user_group"))
        means = [brute.mean(sample) for sample in samples.values()]
        std_errors = [
            math.sqrt(variance(sample) / len(sample)) for sample in samples.values()
        ]
        draws = rng.normal(means, std_errors, size=(200_000, len(samples))).T.copy()
        is_best = draws == draws.max(axis=0)
        assert [row["value_mean"] for row in rows] == pytest.approx(means)
        assert [row["std_error"] for row in rows] == pytest.approx(std_errors)
        win_rates = (is_best / is_best.sum(axis=0)).mean(axis=1)
        assert [row["probability_best"] for row in rows] == pytest.approx(
            win_rates, abs=0.007
        )


@pytest.mark.parametrize("chunk_rows", [bootstrap.CHUNK_ROWS, 60])
def test_bootstrap_bounds_are_close_to_reference_with_more_resamples(
    spark, sample, monkeypatch, chunk_rows
):
    monkeypatch.setattr(bootstrap, "CHUNK_ROWS", chunk_rows)
    valid_rows = [
        row
        for row in sample.rows("variant_days")
        if row["user_group"] is not None
        and brute.net_revenue(row) is not None
        and (row["buyers"] or 0) > 0
    ]
    rows_by_variant = {
        key: rows
        for key, rows in group_rows(valid_rows, "experiment_id", "user_group").items()
        if len(rows) >= 8
    }
    result = collect(comparisons.bootstrap_per_buyer_intervals(spark, sample.folder))
    assert len(result) == len(rows_by_variant)

    rng = np.random.default_rng(2)
    n_within_tolerance = 0
    for row in result:
        rows = rows_by_variant[row["experiment_id"], row["user_group"]]
        net, buyers = np.array(
            [(brute.net_revenue(record), record["buyers"]) for record in rows]
        ).T
        resample_indices = rng.integers(len(rows), size=(5000, len(rows)))
        ratios = net[resample_indices].sum(axis=1) / buyers[resample_indices].sum(
            axis=1
        )
        lower_min, lower_max, upper_min, upper_max = np.percentile(
            ratios, [0.5, 6, 94, 99.5], method="nearest"
        )
        assert (row["n_rows"], row["net_revenue_per_buyer"]) == (
            len(rows),
            pytest.approx(net.sum() / buyers.sum()),
        )
        assert (
            min(net / buyers) <= row["ci_lower"] <= row["ci_upper"] <= max(net / buyers)
        )
        n_within_tolerance += (
            lower_min <= row["ci_lower"] <= lower_max
            and upper_min <= row["ci_upper"] <= upper_max
        )
    assert n_within_tolerance >= 0.99 * len(result)


def test_bootstrap_does_not_depend_on_partitioning(spark, odd, monkeypatch):
    monkeypatch.setattr(bootstrap, "CHUNK_ROWS", 100)
    observations_df = spark.read.parquet(f"{odd.folder}/variant_days.parquet")
    first, second = (
        bootstrap.per_buyer_intervals(Samples(observations_df.repartition(n))).collect()
        for n in (1, 7)
    )
    assert first and sorted(first) == sorted(second)


def test_draw_counts_per_chunk_follow_multinomial_distribution():
    bounds = [0, 10, 11, 700, 1000]
    draw_counts = np.diff(
        [
            bootstrap.count_draws_before(bound, 1000, seed=5, n_resamples=20_000)
            for bound in bounds
        ],
        axis=0,
    )
    probabilities = np.diff(bounds) / 1000
    assert (draw_counts.sum(axis=0) == 1000).all() and draw_counts.min() >= 0
    assert draw_counts.mean(axis=1) == pytest.approx(1000 * probabilities, rel=0.03)
    assert draw_counts.var(axis=1) == pytest.approx(
        1000 * probabilities * (1 - probabilities), rel=0.05
    )


@pytest.mark.parametrize(
    "query",
    [comparisons.approx_rank_effects, comparisons.bootstrap_per_buyer_intervals],
)
def test_estimates_do_not_depend_on_tuning_config(spark, odd, monkeypatch, query):
    default_result = sorted(query(spark, odd.folder).collect())
    monkeypatch.setattr("variantry.operators.statistics.samples.PAIR_BLOCK", 2)
    with settings(spark, TINY_LIMITS):
        assert sorted(query(spark, odd.folder).collect()) == default_result
