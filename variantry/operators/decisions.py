"""Derive a recommendation from statistical test results.

==============  =====================  ==================
difference      practical              not practical
==============  =====================  ==================
significant     ``scale_treatment``    ``keep_control``
otherwise       ``collect_more_data``  ``inconclusive``
==============  =====================  ==================

The winner is the variant with the highest total, regardless of the recommendation.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from variantry.functions.numbers import round_half_even
from variantry.operators.statistics.inference import Inference
from variantry.operators.statistics.two_sample import with_effect_size

MAX_CONFIDENCE = 0.99


class _DecisionRule(NamedTuple):
    """One rule in the decision table. All fields except ``recommendation`` are SQL expressions."""

    recommendation: str
    condition: str
    confidence: str
    risk_codes: str


_DECISION_RULES = (
    _DecisionRule(
        "scale_treatment",
        "significant AND practical",
        f"least(1 - p_value, {MAX_CONFIDENCE}D)",
        "IF(magnitude = 'small', array('small_effect'), array())",
    ),
    _DecisionRule("keep_control", "significant", "0.5D", "array('not_worth_change')"),
    _DecisionRule("collect_more_data", "practical", "0.3D", "array('may_be_chance')"),
    _DecisionRule("inconclusive", "true", "0.1D", "array('delay_without_insight')"),
)

DECISION_COLUMNS = (
    "n_variants",
    "winning_variant",
    "significant",
    "practical",
    "p_value",
    "effect_d",
    "magnitude",
    "recommendation",
    "confidence",
    "risk_codes",
)


def variant_standings(variants: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rank each experiment's variants by ``value_sum`` descending, breaking ties by name."""
    rank_window = Window.partitionBy(*keys).orderBy(F.desc("value_sum"), "user_group")
    ranked = variants.withColumns(
        {
            "place": F.row_number().over(rank_window).cast("long"),
            "top": F.first("value_sum").over(rank_window),
        }
    )
    return ranked.selectExpr(
        *keys,
        "user_group",
        "value_sum",
        "place",
        "CASE place WHEN 1 THEN 'winner' WHEN 2 THEN 'runner_up' ELSE 'other' END AS standing",
        "top - value_sum AS gap_to_winner",
    )


def with_strongest_pair(inference: Inference, pairs: DataFrame) -> DataFrame:
    """Join each tested experiment to the ``strongest`` pairwise comparison involving its winner.

    The strongest pair has the smallest rounded p-value below 1, with ties broken by name.
    ``any_practical`` flags a practically significant difference between the winner and any other variant.
    """
    winner_pairs = pairs.filter("winner.user_group IN (group_a, group_b)").withColumn(
        "p_value", round_half_even("test.p", 6)
    )
    rival_sql = "IF(group_a = winner.user_group, group_b, group_a)"
    strongest_pairs = winner_pairs.groupBy(*inference.keys).agg(
        F.expr(
            f"""
            min_by(struct({rival_sql} AS rival, p_value, abs(effect_d) AS effect_d, magnitude),
                   struct(p_value, group_a, group_b)) FILTER (WHERE p_value < 1) AS strongest"""
        ),
        F.expr(
            f"bool_or(abs(effect_d) >= {inference.settings.practical_effect}D) AS any_practical"
        ),
    )
    return inference.experiments.join(strongest_pairs, inference.keys, "left")


def with_evidence(
    experiments: DataFrame, alpha_sql: str, practical_effect: float
) -> DataFrame:
    """Add the decision rules' input columns to the output of :func:`with_strongest_pair`.

    Two-variant experiments use their single test. Those with more variants use the winner's strongest pair,
    but only if the omnibus test is significant at the level given by the SQL expression ``alpha_sql``.
    """
    with_significance = with_effect_size(experiments).withColumns(
        {
            "significant": F.expr(f"(test.p < {alpha_sql}) IS TRUE"),
            "headline_p": round_half_even("test.p", 6),
        }
    )
    evidence_sql = """
        CASE WHEN n_variants = 2 THEN struct(
                 IF(a.user_group = winner.user_group, b.user_group, a.user_group) AS rival,
                 headline_p AS p_value, effect_d, magnitude)
             WHEN significant AND strongest IS NOT NULL THEN strongest
             ELSE struct(string(NULL) AS rival, 1D AS p_value, 0D AS effect_d, 'negligible' AS magnitude)
        END"""
    practical_sql = f"IF(n_variants = 2, abs(effect_d) >= {practical_effect}D, significant AND any_practical) IS TRUE"
    evidence = with_significance.selectExpr(
        *experiments.columns,
        "significant",
        "headline_p",
        "winner.user_group AS winning_variant",
        f"{practical_sql} AS practical",
        f"{evidence_sql} AS evidence",
    )
    return evidence.select("*", "evidence.*").drop(
        "evidence", "strongest", "any_practical"
    )


def with_recommendation(evidence: DataFrame) -> DataFrame:
    """Apply the decision rules to add ``recommendation``, ``confidence`` and ``risk_codes``."""
    when_clauses = " ".join(f"""WHEN {rule.condition} THEN struct(
            '{rule.recommendation}' AS recommendation,
            {rule.confidence} AS confidence,
            {rule.risk_codes} AS risk_codes)""" for rule in _DECISION_RULES)
    return evidence.selectExpr("*", f"CASE {when_clauses} END AS outcome").select(
        *evidence.columns,
        "outcome.recommendation",
        round_half_even("outcome.confidence", 4).alias("confidence"),
        "outcome.risk_codes",
    )


def decide(inference: Inference, pairs: DataFrame | None = None) -> DataFrame:
    """Return one decision per experiment with two or more variants, including its test result and evidence.

    Pass ``inference.all_pairs`` as ``pairs`` to reuse them if they are needed elsewhere. By default, only
    pairs involving the winner are tested.
    """
    settings = inference.settings
    experiments = with_strongest_pair(
        inference, inference.winner_pairs() if pairs is None else pairs
    )
    evidence = with_evidence(
        experiments, f"{settings.significance_level}D", settings.practical_effect
    )
    return with_recommendation(evidence)


def decide_two_variant_experiments(inference: Inference) -> DataFrame:
    """Return the rows of :func:`decide` for two-variant experiments, which need no post-hoc pairwise tests."""
    settings = inference.settings
    experiments = inference.experiments.filter("n_variants = 2")
    without_pairs = experiments.withColumns(
        {"strongest": F.lit(None), "any_practical": F.lit(False)}
    )
    evidence = with_evidence(
        without_pairs, f"{settings.significance_level}D", settings.practical_effect
    )
    return with_recommendation(evidence)
