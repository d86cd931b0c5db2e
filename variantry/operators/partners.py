"""Partner-level analysis across experiments: outcomes, pooled effects and cashback response."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from variantry.operators import decisions
from variantry.operators.statistics.inference import Inference
from variantry.operators.statistics.meta_analysis import pool_effects
from variantry.operators.statistics.samples import Samples, moment_aggregates
from variantry.operators.statistics.two_sample import cohens_d
from variantry.settings import DEFAULT_SETTINGS, AnalysisSettings

_OUTCOME_COUNTS = {
    "n_scale": "scale_treatment",
    "n_keep": "keep_control",
    "n_more_data": "collect_more_data",
    "n_inconclusive": "inconclusive",
}
_MIN_RATE_SPREAD = 1e-6
_MAX_SLOPE = 10


def build_scorecard(
    observations: DataFrame, settings: AnalysisSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate outcomes and net revenue per partner, attributing each experiment to its most frequent partner."""
    inference = Inference(Samples(observations), settings)
    row_counts = (
        observations.filter("partner IS NOT NULL")
        .groupBy("experiment_id", "partner")
        .count()
    )
    top_partners = row_counts.groupBy("experiment_id").agg(
        F.expr("min_by(partner, struct(-count, partner)) AS partner")
    )
    revenue = (
        decisions.variant_standings(inference.variants, inference.keys)
        .groupBy("experiment_id")
        .agg(
            F.sum("value_sum").alias("net_revenue"),
            F.expr("max(gap_to_winner) FILTER (WHERE place = 2) AS lead"),
        )
    )
    experiments = (
        decisions.decide(inference)
        .join(revenue, "experiment_id")
        .join(top_partners, "experiment_id", "left")
    )
    return experiments.groupBy("partner").agg(
        F.count("*").alias("n_experiments"),
        *(
            F.expr(f"count_if(recommendation = '{code}') AS {name}")
            for name, code in _OUTCOME_COUNTS.items()
        ),
        F.sum("net_revenue").alias("total_net_revenue"),
        F.expr("sum(IF(recommendation = 'scale_treatment', lead, 0)) AS scaled_lead"),
    )


def compute_higher_cashback_effects(observations: DataFrame) -> DataFrame:
    """Compute Cohen's d of higher cashback, and its variance, for each two-variant, single-partner experiment.

    The higher-cashback variant is the one that pays out the larger share of its commission.
    """
    variants = (
        Samples(observations)
        .rows.groupBy("experiment_id", "user_group")
        .agg(
            *moment_aggregates(),
            F.expr(
                "CASE WHEN count(*) >= 2 AND sum(commission) > 0 THEN sum(cashback) / sum(commission) END AS share"
            ),
            F.min("partner").alias("first_partner"),
            F.max("partner").alias("last_partner"),
        )
    )
    variant_struct = "struct(share, n_values, value_mean, value_variance)"
    experiments = variants.groupBy("experiment_id").agg(
        F.expr(
            "count(*) = 2 AND min(share) < max(share) AND min(first_partner) = max(last_partner) AS usable"
        ),
        F.min("first_partner").alias("partner"),
        F.expr(f"max({variant_struct}) AS a"),
        F.expr(f"min({variant_struct}) AS b"),
    )
    return (
        experiments.filter("usable")
        .withColumn("effect", cohens_d())
        .selectExpr(
            "experiment_id",
            "partner",
            "effect",
            "1 / a.n_values + 1 / b.n_values + pow(effect, 2) / (2 * (a.n_values + b.n_values)) AS variance",
        )
    )


def pool_offer_effects(observations: DataFrame) -> DataFrame:
    """Estimate the effect of higher cashback on net revenue per partner, using a random-effects model."""
    pooled = pool_effects(compute_higher_cashback_effects(observations), "partner")
    return pooled.withColumnsRenamed(
        {"n_effects": "n_experiments", "pooled_effect": "pooled_d"}
    )


def fit_cashback_response(observations: DataFrame) -> DataFrame:
    """Fit the least-squares slope of log buyers on the cashback rate (in percent) for each partner.

    Each experiment has its own intercept. The slope is the ratio of the summed within-experiment
    co-moments, so it needs only two aggregations and no design matrix.
    """
    points = observations.filter(
        "partner IS NOT NULL AND cashback IS NOT NULL AND buyers > 0 AND total_sales > 0"
    ).selectExpr(
        "partner",
        "experiment_id",
        "cashback / total_sales * 100 AS x",
        "ln(buyers) AS y",
    )
    experiments = points.groupBy("partner", "experiment_id").agg(
        F.count("*").alias("n_rows"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_sxy("y", "x").alias("sxy"),
    )
    fitted = experiments.groupBy("partner").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count("*").alias("n_experiments"),
        F.expr(
            f"CASE WHEN sum(sxx) >= {_MIN_RATE_SPREAD} THEN sum(sxy) / sum(sxx) END AS slope"
        ),
    )
    return fitted.selectExpr(
        "*", f"CASE WHEN slope <= {_MAX_SLOPE} THEN expm1(slope) END AS buyers_lift"
    )
