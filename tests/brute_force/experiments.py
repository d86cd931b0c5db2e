"""Reference statistics for a single experiment, represented as a dict mapping variant names to lists of values."""

import math
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import combinations
from statistics import NormalDist, variance

import numpy as np

from tests.brute_force.distributions import (
    chi_square_survival,
    f_survival,
    normal_survival,
    student_quantile,
    u_counts,
)


def net_revenue(row):
    return (
        None
        if None in (row["commission"], row["cashback"])
        else row["commission"] - row["cashback"]
    )


def group_samples(rows, metric=net_revenue):
    """Group metric values by experiment id and variant, with variants sorted by name."""
    experiments = defaultdict(lambda: defaultdict(list))
    for row in rows:
        if row["user_group"] is not None and metric(row) is not None:
            experiments[row["experiment_id"]][row["user_group"]].append(metric(row))
    return {
        experiment_id: dict(sorted(variants.items()))
        for experiment_id, variants in experiments.items()
    }


@cache
def feed_experiments(tables):
    return group_samples(tables.rows("variant_days"))


def map_experiments(tables, compute, min_variants=1):
    """Apply ``compute`` to each experiment in the warehouse feed and yield the result rows with the experiment id."""
    for experiment_id, variants in feed_experiments(tables).items():
        if len(variants) >= min_variants:
            result = compute(variants)
            for row in [result] if isinstance(result, dict) else result:
                yield {"experiment_id": experiment_id, **row}


def compare_variant_pairs(variants, *comparisons):
    for (name_a, a), (name_b, b) in combinations(variants.items(), 2):
        row = {"group_a": name_a, "group_b": name_b, "n_a": len(a), "n_b": len(b)}
        for compare in comparisons:
            row |= compare(a, b)
        yield row


def mean(values):
    return sum(values) / len(values)


def build_test_result(statistic, p, **extra):
    if p is None:
        return {
            "statistic": None,
            "p_value": None,
            "p": math.inf,
            "significant": False,
            **extra,
        }
    return {
        "statistic": round(float(statistic), 6),
        "p_value": round(p, 6),
        "p": p,
        "significant": p < 0.05,
        **extra,
    }


def shapiro_wilk(values):
    n = len(values)
    metadata = {"n_values": n, "large_sample": n > 5000}
    if n < 8 or len(set(values)) == 1:
        return build_test_result(
            None,
            None,
            is_normal=False,
            note="too_small" if n < 8 else "zero_variance",
            **metadata
        )
    scores = np.array(normal_scores(n))
    unit_scores = scores / np.linalg.norm(scores)
    u = n**-0.5
    coef_n = unit_scores[-1] + np.polyval(
        [-2.706056, 4.434685, -2.07119, -0.147981, 0.221157, 0], u
    )
    coef_n1 = unit_scores[-2] + np.polyval(
        [-3.582633, 5.682633, -1.752461, -0.293762, 0.042981, 0], u
    )
    inner_coefs = (
        scores[2:-2]
        / np.linalg.norm(scores[2:-2])
        * math.sqrt(1 - 2 * coef_n**2 - 2 * coef_n1**2)
    )
    w = (
        np.corrcoef([-coef_n, -coef_n1, *inner_coefs, coef_n1, coef_n], sorted(values))[
            0, 1
        ]
        ** 2
    )
    if n <= 11:
        y = -math.log(0.459 * n - 2.273 - math.log(1 - w))
        mu = np.polyval([-0.0006714, 0.025054, -0.39978, 0.544], n)
        log_sd = np.polyval([-0.0020322, 0.062767, -0.77857, 1.3822], n)
    else:
        y = math.log(1 - w)
        mu = np.polyval([0.0038915, -0.083751, -0.31082, -1.5861], math.log(n))
        log_sd = np.polyval([0.0030302, -0.082676, -0.4803], math.log(n))
    p = normal_survival((y - mu) / math.exp(log_sd))
    return build_test_result(w, p, is_normal=p > 0.05, note=None, **metadata)


def normal_scores(n):
    return [NormalDist().inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)]


def welch(a, b):
    if min(len(a), len(b)) < 2 or variance(a) == variance(b) == 0:
        return build_test_result(None, None, df=None)
    var_mean_a = variance(a) / len(a)
    var_mean_b = variance(b) / len(b)
    t = (mean(a) - mean(b)) / math.sqrt(var_mean_a + var_mean_b)
    df = (var_mean_a + var_mean_b) ** 2 / (
        var_mean_a**2 / (len(a) - 1) + var_mean_b**2 / (len(b) - 1)
    )
    return build_test_result(t, f_survival(t * t, 1, df), df=df)


def mann_whitney(a, b):
    b_array = np.array(b)
    n_pairs = len(a) * len(b)
    n = len(a) + len(b)
    u = float(
        sum(
            count * (np.sign(value - b_array) + 1).sum() / 2
            for value, count in Counter(a).items()
        )
    )
    tie_counts = Counter(a + b).values()
    u_max = max(u, n_pairs - u)
    is_exact = min(len(a), len(b)) <= 8 and max(tie_counts) == 1
    if is_exact:
        counts = u_counts(*sorted([len(a), len(b)]))
        tail_prob = float(counts[int(u_max) :].sum() / counts.sum())
    elif len(tie_counts) == 1:
        tail_prob = 1
    else:
        u_variance = (
            n_pairs / 12 * (n + 1 - sum(t**3 - t for t in tie_counts) / (n * (n - 1)))
        )
        tail_prob = normal_survival((u_max - n_pairs / 2 - 0.5) / math.sqrt(u_variance))
    return build_test_result(u, min(1.0, 2 * tail_prob), is_exact=is_exact)


def anova(*samples):
    pooled = [value for sample in samples for value in sample]

    def sum_of_squares(values):
        return sum(Fraction(value) ** 2 for value in values) - Fraction(
            sum(values)
        ) ** 2 / len(values)

    ss_within = sum(map(sum_of_squares, samples))
    df = {"df_between": len(samples) - 1, "df_within": len(pooled) - len(samples)}
    if ss_within == 0:
        return build_test_result(None, None, **df)
    f = float(
        (sum_of_squares(pooled) - ss_within)
        / df["df_between"]
        / (ss_within / df["df_within"])
    )
    return build_test_result(f, f_survival(f, *df.values()), **df)


def kruskal_wallis(*samples):
    ranks = defaultdict(list)
    for rank, value in enumerate(
        sorted(value for sample in samples for value in sample), 1
    ):
        ranks[value].append(rank)
    n, df = sum(map(len, samples)), len(samples) - 1
    if len(ranks) == 1:
        return build_test_result(None, None, n_values=n, df=df)
    midranks = {value: Fraction(sum(tied), len(tied)) for value, tied in ranks.items()}
    h = 12 * sum(
        sum(map(midranks.get, sample)) ** 2 / len(sample) for sample in samples
    ) / (n * (n + 1)) - 3 * (n + 1)
    h /= 1 - Fraction(
        sum(len(tied) ** 3 - len(tied) for tied in ranks.values()), n**3 - n
    )
    return build_test_result(h, chi_square_survival(h, df), n_values=n, df=df)


def interval(a, b, level=0.95):
    difference = mean(a) - mean(b)
    row = {
        "mean_difference": round(difference, 2),
        "std_error": None,
        "ci_lower": None,
        "ci_upper": None,
    }
    if min(len(a), len(b)) > 1:
        std_error = math.sqrt(variance(a) / len(a) + variance(b) / len(b))
        margin = std_error * student_quantile((1 + level) / 2, len(a) + len(b) - 2)
        ci_lower = round(difference - margin, 2)
        ci_upper = round(difference + margin, 2)
        row |= {"std_error": std_error, "ci_lower": ci_lower, "ci_upper": ci_upper}
    return row


def effect(a, b):
    if min(len(a), len(b)) < 2:
        return {"effect_d": None, "magnitude": "negligible"}
    pooled_variance = sum((len(sample) - 1) * variance(sample) for sample in (a, b)) / (
        len(a) + len(b) - 2
    )
    d = (mean(a) - mean(b)) / math.sqrt(pooled_variance) if pooled_variance else 0.0
    magnitude_index = sum(abs(d) >= threshold for threshold in (0.2, 0.5, 0.8))
    return {
        "d": d,
        "effect_d": round(d, 4),
        "magnitude": ["negligible", "small", "medium", "large"][magnitude_index],
    }


def plan(variants):
    k = len(variants)
    all_normal = all(shapiro_wilk(sample)["is_normal"] for sample in variants.values())
    methods = {1: ["none"] * 2, 2: ["mann_whitney", "welch"]}.get(
        k, ["kruskal_wallis", "anova"]
    )
    return {
        "n_variants": k,
        "group_names": list(variants),
        "all_normal": all_normal,
        "test_method": methods[all_normal],
        "n_pairs": math.comb(k, 2),
    }


def headline(variants, alpha=0.05):
    test_plan = plan(variants)
    tests = {
        test.__name__: test for test in (welch, mann_whitney, anova, kruskal_wallis)
    }
    row = test_plan | tests[test_plan["test_method"]](*variants.values())
    if len(variants) == 2:
        row |= next(compare_variant_pairs(variants, interval, effect))
    return row | {
        "significant": row["p"] < alpha,
        "top_variant": max(variants, key=lambda name: sum(variants[name])),
    }


def bonferroni(variants, alpha=0.05):
    overall = headline(variants, alpha)
    if len(variants) == 2 or not overall["significant"]:
        return []
    test = welch if overall["all_normal"] else mann_whitney
    alpha_adj = alpha / overall["n_pairs"]
    return [
        pair
        | {
            "test_method": test.__name__,
            "adjusted_alpha": round(alpha_adj, 4),
            "significant": pair["p"] < alpha_adj,
        }
        for pair in compare_variant_pairs(variants, test, interval, effect)
    ]


def decision(variants, alpha=0.05):
    overall = headline(variants, alpha)
    pairs = bonferroni(variants, alpha)
    winner = overall["top_variant"]
    if len(variants) == 2:
        winner_pairs, evidence = [overall], {}
    else:
        winner_pairs = [
            pair for pair in pairs if winner in (pair["group_a"], pair["group_b"])
        ]
        fallback = {
            "p_value": 1.0,
            "effect_d": 0.0,
            "magnitude": "negligible",
            "group_a": None,
            "group_b": None,
        }
        best = min([fallback, *winner_pairs], key=lambda pair: pair["p_value"])
        evidence = {
            "p_value": best["p_value"],
            "effect_d": best["effect_d"] and abs(best["effect_d"]),
            "magnitude": best["magnitude"],
            "rival": best["group_b" if best["group_a"] == winner else "group_a"],
        }
    row = (
        overall
        | evidence
        | {"practical": any(abs(pair["effect_d"] or 0) >= 0.2 for pair in winner_pairs)}
    )
    effect_risks = ["small_effect"] if row["magnitude"] == "small" else []
    outcome = {
        (True, True): (
            "scale_treatment",
            round(min(1 - row["p_value"], 0.99), 4),
            effect_risks,
        ),
        (True, False): ("keep_control", 0.5, ["not_worth_change"]),
        (False, True): ("collect_more_data", 0.3, ["may_be_chance"]),
        (False, False): ("inconclusive", 0.1, ["delay_without_insight"]),
    }[row["significant"], row["practical"]]
    return (
        row
        | dict(zip(("recommendation", "confidence", "risk_codes"), outcome))
        | {
            "winning_variant": winner,
            "winner_net_revenue": sum(variants[winner]),
            "headline_p": overall["p_value"],
            "period_days": max(map(len, variants.values())),
            "n_pairwise": len(pairs),
            "n_significant_pairs": sum(pair["significant"] for pair in pairs),
        }
    )


@cache
def feed_decisions(tables):
    return list(map_experiments(tables, decision, min_variants=2))
