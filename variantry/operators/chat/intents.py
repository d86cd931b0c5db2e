"""A naive Bayes classifier that learns the hosted model's intent routing from its logged replies.

The model is a table with one row per word, so neither training nor prediction has a vocabulary limit.
"""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from variantry.functions.text import WHITE_SPACE, fold_accents
from variantry.operators.chat.messages import (
    MESSAGE_ORDER,
    SESSION,
    reply_links,
    request_text,
)
from variantry.operators.chat.replies import with_reply_fields
from variantry.scaling.hot_keys import join_lookup
from variantry.scaling.scratch import materialize

# Ties go to the first intent, which makes it the default when there is no training data.
INTENTS = ("unclear", "analyze", "exit", "greeting", "help")

_SMOOTHING = 0.1
# Log-probabilities are stored as fixed-point integers, so their sums don't depend on the order of addition.
_FIXED_POINT_SCALE = 1_000_000
_LOG_ZERO = -(2**62)


class IntentModel(NamedTuple):
    """Log priors and per-feature log-likelihoods (the ``weights`` column), both in ``INTENTS`` order."""

    priors: list[int]
    features: DataFrame


def label_requests(messages: DataFrame) -> DataFrame:
    """Label each non-blank user message with the ``logged_intent`` of the reply directly after it, if any."""
    parsed_messages = with_reply_fields(messages.distinct()).select(
        *SESSION,
        *MESSAGE_ORDER,
        request_text().alias("text"),
        F.expr(
            f"CASE WHEN parsed AND intent IN {INTENTS} THEN intent END AS logged_intent"
        ),
    )
    turns = materialize(parsed_messages, "turns")
    replies = turns.selectExpr("message_id AS reply_id", "logged_intent").dropna()
    labels = reply_links(turns).join(replies, "reply_id").drop("reply_id")
    return (
        turns.filter("text IS NOT NULL")
        .drop("logged_intent")
        .join(labels, "message_id", "left")
    )


def train(examples: DataFrame) -> IntentModel:
    """Fit the model on the ``text`` of the rows that have a ``logged_intent``."""
    text_counts = (
        examples.filter("logged_intent IS NOT NULL")
        .groupBy("text")
        .agg(
            *(
                F.expr(f"count_if(logged_intent = '{intent}') AS `{intent}`")
                for intent in INTENTS
            )
        )
    )
    sum_exprs = [F.expr(f"nvl(sum(`{intent}`), 0) AS `{intent}`") for intent in INTENTS]
    feature_counts = materialize(
        _explode_features(text_counts).groupBy("feature").agg(*sum_exprs),
        "feature-counts",
    )
    class_counts = text_counts.agg(*sum_exprs).first()
    feature_totals = feature_counts.agg(
        *sum_exprs, F.count("*").alias("vocabulary")
    ).first()

    weights_sql = ", ".join(
        f"bigint({_FIXED_POINT_SCALE} * ln((`{intent}` + {_SMOOTHING}D) / {feature_totals[intent] + _SMOOTHING * feature_totals.vocabulary}D))"
        for intent in INTENTS
    )
    priors = [
        int(_FIXED_POINT_SCALE * math.log(n)) if n else _LOG_ZERO for n in class_counts
    ]
    return IntentModel(
        priors, feature_counts.selectExpr("feature", f"array({weights_sql}) AS weights")
    )


def with_prediction(requests: DataFrame, model: IntentModel) -> DataFrame:
    """Add ``predicted_intent``, scoring each distinct ``text`` once and ignoring out-of-vocabulary words."""
    keyed_requests = requests.withColumn("text_key", F.sha2("text", 256))
    features = _explode_features(
        keyed_requests.select("text_key", "text").distinct()
    ).drop("text")
    weighted_features = join_lookup(features, model.features, ["feature"], "left")
    scores_sql = ", ".join(
        f"{prior}L + nvl(sum(weights[{i}]), 0)" for i, prior in enumerate(model.priors)
    )
    argmax_sql = f"element_at(array{INTENTS}, int(array_position(scores, array_max(scores)))) AS predicted_intent"
    predictions = weighted_features.groupBy("text_key").agg(
        F.expr(f"array({scores_sql}) AS scores")
    )
    return join_lookup(
        keyed_requests, predictions.selectExpr("text_key", argmax_sql), ["text_key"]
    ).drop("text_key")


def _explode_features(texts: DataFrame) -> DataFrame:
    """Explode each text into one row per distinct word or symbol, plus a length feature. All numbers become '0'."""
    normalized = F.regexp_replace(fold_accents("text"), "[0-9]+", "0")
    words = F.regexp_extract_all(normalized, F.lit(rf"\p{{L}}+|[^{WHITE_SPACE}]"), 0)
    return texts.withColumn("words", words).selectExpr(
        *(f"`{column}`" for column in texts.columns),
        "explode(array_append(array_distinct(words), 'length ' || least(size(words), 8))) AS feature",
    )
