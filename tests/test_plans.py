"""Tests for the physical plans of queries that read the largest tables."""

import re

import pytest

from tests.support import settings
from variantry.queries import (
    comparisons,
    files,
    jobs,
    quality,
    recommendations,
    variants,
)
from variantry.scaling.hot_keys import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from variantry.sources.tables import read_table


@pytest.fixture
def plan_of(spark, sample, capsys):
    def explain(query):
        query(spark, sample.folder).explain("formatted")
        return capsys.readouterr().out

    return explain


def operators(plan):
    return re.findall(r"(?m)^\(\d+\) (\w+)", plan)


@pytest.mark.parametrize(
    "query, n_shuffles",
    [
        (quality.parse_dates, 0),
        (quality.parse_money, 0),
        (quality.duplicate_rows, 1),
        (variants.variant_metrics, 1),
        (comparisons.normality_tests, 1),
        (comparisons.kruskal_wallis_tests, 1),
    ],
)
def test_plan_has_one_scan_no_python_udfs_and_at_most_one_shuffle(
    plan_of, query, n_shuffles
):
    nodes = operators(plan_of(query))
    assert (nodes.count("Scan"), nodes.count("Exchange")) == (1, n_shuffles)
    assert not [node for node in nodes if "Python" in node or "Arrow" in node]


def test_file_contents_are_split_once_without_shuffle(plan_of):
    plan = plan_of(files.check_csv_files)
    assert "Exchange" not in operators(plan) and plan.count("split(replace(") == 1


def test_anova_uses_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of(comparisons.anova_tests)
    assert re.findall(r"(\w+):(?:bigint|string)", plan) == [
        "experiment_id",
        "user_group",
        "commission",
        "cashback",
    ]
    assert "IsNotNull(user_group)" in re.search("PushedFilters: (.*)", plan)[1]


@pytest.mark.parametrize(
    "query, table, n_passes",
    [
        (recommendations.decide_experiments, "variant_days", 1),
        (jobs.prepare_experiment_rows, "experiment_rows", 2),
    ],
)
def test_scan_count_for_large_inputs(
    spark, sample, monkeypatch, query, table, n_passes
):
    n_rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_rows_read.add(batch.num_rows)
            yield batch

    df = read_table(spark, sample.folder, table)
    monkeypatch.setattr(
        "variantry.queries.common.read_table",
        lambda *_: df.mapInArrow(count_rows, df.schema),
    )
    with settings(spark, {MAX_GROUP_ROWS: "1000", MAX_BROADCAST_BYTES: "0"}):
        query(spark, sample.folder).collect()
    assert n_rows_read.value == n_passes * df.count()


def test_hot_key_filter_is_pushed_down(spark, plan_of):
    with settings(spark, {MAX_GROUP_ROWS: "1000"}):
        assert re.search(
            r"PushedFilters: .*(EqualTo|In)\(experiment_id",
            plan_of(comparisons.normality_tests),
        )
