"""Tests for decisions and downstream queries against brute-force reference implementations."""

import math
from collections import Counter
from itertools import count

import pytest

from tests.brute_force import experiments as brute
from tests.brute_force.distributions import bisect, student_quantile
from tests.brute_force.experiments import (
    feed_decisions,
    feed_experiments,
    map_experiments,
    group_samples,
)
from tests.facts import INTERIM_ALPHA_LEVELS
from tests.support import assert_rows_equal, group_rows
from variantry import AnalysisSettings
from variantry.operators.decisions import with_recommendation
from variantry.queries import over_time, recommendations

OUTCOME_COUNTS = {
    "scale_treatment": "n_scale",
    "keep_control": "n_keep",
    "collect_more_data": "n_more_data",
    "inconclusive": "n_inconclusive",
}


def sample_rows(tables):
    rows = tables.rows("variant_days")
    return [
        row
        for row in rows
        if row["user_group"] is not None and brute.net_revenue(row) is not None
    ]


def test_decision_table(spark):
    evidence = spark.createDataFrame(
        [
            (True, True, 0.001, "large"),
            (True, True, 0.03, "small"),
            (True, False, 0.01, "negligible"),
            (False, True, 0.08, "medium"),
            (False, False, 0.6, "negligible"),
        ],
        "significant boolean, practical boolean, p_value double, magnitude string",
    )
    assert [row[4:] for row in with_recommendation(evidence).collect()] == [
        ("scale_treatment", 0.99, []),
        ("scale_treatment", 0.97, ["small_effect"]),
        ("keep_control", 0.5, ["not_worth_change"]),
        ("collect_more_data", 0.3, ["may_be_chance"]),
        ("inconclusive", 0.1, ["delay_without_insight"]),
    ]


@pytest.mark.parametrize(
    "setting",
    [{"significance_level": 5}, {"confidence_level": 1}, {"practical_effect": 0}],
)
def test_rejects_invalid_settings(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        AnalysisSettings(**setting)


def test_decisions(spark, tables):
    assert {row["recommendation"] for row in feed_decisions(tables)} == set(
        OUTCOME_COUNTS
    )
    assert_rows_equal(
        recommendations.decide_experiments(spark, tables.folder), feed_decisions(tables)
    )


def test_winner_evidence(spark, tables):
    expected = [row for row in feed_decisions(tables) if row["n_variants"] > 2]
    assert_rows_equal(recommendations.winner_evidence(spark, tables.folder), expected)


def test_sweep_matches_decision_at_each_significance_level(spark, tables):
    def decide_per_alpha(samples):
        return [
            {"alpha_percent": percent, **brute.decision(samples, percent / 100)}
            for percent in (1, 5, 10)
        ]

    assert_rows_equal(
        recommendations.significance_level_sweep(spark, tables.folder),
        map_experiments(tables, decide_per_alpha, 2),
    )


def test_required_sample_sizes(spark, tables):
    def meets_target_power(n, effect):
        return (
            n
            >= 2
            * (student_quantile(0.975, 2 * n - 2) + student_quantile(0.8, 2 * n - 2))
            ** 2
            / effect**2
        )

    expected = []
    for row in feed_decisions(tables):
        if row["recommendation"] == "collect_more_data":
            n_required = next(
                n for n in count(2) if meets_target_power(n, row["effect_d"])
            )
            n_now = min(row["n_a"], row["n_b"])
            expected.append(
                row
                | {
                    "n_now": n_now,
                    "n_required": n_required,
                    "n_more": max(n_required - n_now, 0),
                }
            )
    assert_rows_equal(
        recommendations.required_sample_sizes(spark, tables.folder), expected
    )


def test_duplicate_impact(spark, tables):
    rows_by_id = group_rows(tables.rows("variant_days"), "experiment_id")
    expected = []
    for row in feed_decisions(tables):
        rows = rows_by_id[row["experiment_id"]]
        distinct = {
            tuple((record | {"received_at": None}).values()): record for record in rows
        }
        if len(distinct) < len(rows):
            clean = brute.decision(
                group_samples(distinct.values())[row["experiment_id"]]
            )
            expected.append(
                row
                | {
                    "n_extra": len(rows) - len(distinct),
                    "clean_recommendation": clean["recommendation"],
                    "clean_winner": clean["winning_variant"],
                    "changed": any(
                        row[column] != clean[column]
                        for column in ("recommendation", "winning_variant")
                    ),
                }
            )
    assert_rows_equal(recommendations.duplicate_impact(spark, tables.folder), expected)


def test_false_discovery_control(spark, tables):
    tested = [row for row in feed_decisions(tables) if row["headline_p"] is not None]
    p_values = {row["experiment_id"]: row["headline_p"] for row in tested}
    rank = {
        p: sum(other <= p for other in p_values.values()) for p in p_values.values()
    }
    q = {
        p: min(len(p_values) * other / rank[other] for other in rank if other >= p)
        for p in rank
    }
    expected = [
        {
            "experiment_id": key,
            "p_value": p,
            "p_rank": rank[p],
            "q_value": q[p],
            "is_discovery": q[p] < 0.05,
        }
        for key, p in p_values.items()
    ]
    assert_rows_equal(
        recommendations.false_discovery_control(spark, tables.folder), expected
    )


def test_sequential_stopping(spark, tables):
    dated_rows = [row for row in sample_rows(tables) if row["obs_date"]]
    expected = []
    for experiment_id, rows in group_rows(dated_rows, "experiment_id").items():
        days, names = sorted(group_rows(rows, "obs_date")), sorted(
            group_rows(rows, "user_group")
        )
        for look_no, alpha in enumerate(
            INTERIM_ALPHA_LEVELS if len(names) == 2 and len(days) >= 5 else [], 1
        ):
            look_date = days[math.ceil(look_no * len(days) / 5) - 1]
            interim_samples = group_samples(
                row for row in rows if row["obs_date"] <= look_date
            )[experiment_id]
            test = brute.welch(*(interim_samples.get(name, []) for name in names))
            expected.append(
                test
                | {
                    "experiment_id": experiment_id,
                    "look_no": look_no,
                    "look_date": look_date,
                    "n_values": sum(map(len, interim_samples.values())),
                    "stops": test["p"] < alpha,
                }
            )
            if test["p"] < alpha:
                break
    assert_rows_equal(over_time.sequential_stopping(spark, tables.folder), expected)


def test_partner_scorecard(spark, tables):
    rows_by_id = group_rows(tables.rows("variant_days"), "experiment_id")
    scorecards = {}
    for row in feed_decisions(tables):
        partner_counts = Counter(
            r["partner"]
            for r in rows_by_id[row["experiment_id"]]
            if r["partner"] is not None
        )
        partner = max(sorted(partner_counts), key=partner_counts.get, default=None)
        totals = sorted(
            map(sum, feed_experiments(tables)[row["experiment_id"]].values())
        )
        scorecards.setdefault(partner, Counter(partner=partner)).update(
            {
                "n_experiments": 1,
                OUTCOME_COUNTS[row["recommendation"]]: 1,
                "total_net_revenue": sum(totals),
                "scaled_lead": (totals[-1] - totals[-2])
                * (row["recommendation"] == "scale_treatment"),
            }
        )
    assert_rows_equal(
        recommendations.partner_scorecard(spark, tables.folder), scorecards.values()
    )


def higher_cashback_effects(tables):
    for rows in group_rows(sample_rows(tables), "experiment_id").values():
        partners, variants = {row["partner"] for row in rows} - {None}, list(
            group_rows(rows, "user_group").values()
        )
        commissions = [
            sum(row["commission"] for row in variant) for variant in variants
        ]
        if (
            len(partners) == 1
            and len(variants) == 2
            and min(map(len, variants)) >= 2
            and min(commissions) > 0
        ):
            rate_a, rate_b = (
                sum(row["cashback"] for row in v) / total
                for v, total in zip(variants, commissions)
            )
            a, b = ([brute.net_revenue(row) for row in variant] for variant in variants)
            d = brute.effect(a, b)["d"] * (1 if rate_a > rate_b else -1)
            if rate_a != rate_b:
                yield {
                    "partner": partners.pop(),
                    "d": d,
                    "v": len(rows) / (len(a) * len(b)) + d**2 / (2 * len(rows)),
                }


def paule_mandel(effects):
    def fit(tau2):
        weights = [1 / (effect["v"] + tau2) for effect in effects]
        pooled = sum(
            weight * effect["d"] for weight, effect in zip(weights, effects)
        ) / sum(weights)
        q = sum(
            weight * (effect["d"] - pooled) ** 2
            for weight, effect in zip(weights, effects)
        )
        std_error = sum(weights) ** -0.5
        return {
            "n_experiments": len(effects),
            "tau2": tau2,
            "pooled_d": pooled,
            "std_error": std_error,
            "q": q,
        }

    return fit(bisect(lambda tau2: fit(tau2)["q"] > len(effects) - 1, 0, 1e9))


def test_pooled_partner_effects(spark, tables):
    by_partner = group_rows(higher_cashback_effects(tables), "partner")
    expected = [
        {"partner": name, **paule_mandel(effects)}
        for name, effects in by_partner.items()
        if len(effects) > 1
    ]
    assert_rows_equal(
        recommendations.pooled_partner_effects(spark, tables.folder), expected
    )
