"""Compare the hosted model's routing with the fallback keyword matcher used when no model is available."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from variantry.operators.chat.keywords import match_requests
from variantry.operators.chat.messages import reply_links
from variantry.operators.chat.replies import validate_replies
from variantry.scaling.concurrency import run_concurrently

# Maps the model's reply to a matcher intent. The matcher has no 'help', and uses 'analyze' only for a single dataset.
_MODEL_INTENT = """
    CASE WHEN NOT parsed THEN NULL
         WHEN intent IN ('greeting', 'help') THEN 'greeting'
         WHEN intent = 'exit' THEN 'exit'
         WHEN intent = 'analyze' AND dataset IS NOT NULL THEN 'analyze'
         WHEN intent = 'analyze' AND array_size(ambiguous) > 0 THEN 'ambiguous'
         ELSE 'unclear'
    END"""


def compute_routing_agreement(messages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count, per folder, the model's invalid replies and the replies that agree with the keyword matcher."""
    (requests, candidates), replies, links = run_concurrently(
        messages.sparkSession,
        lambda: match_requests(messages, catalog),
        lambda: validate_replies(messages, catalog),
        lambda: reply_links(messages),
    )
    keyword_routing = candidates.with_intent(requests).select(
        "message_id", "folder_id", "intent", "experiment_id"
    )
    model_routing = replies.selectExpr(
        "message_id AS reply_id",
        f"{_MODEL_INTENT} AS model_intent",
        "dataset",
        "experiment_id AS model_choice",
    )
    same_choice = F.col("experiment_id") == F.col("model_choice")
    return (
        keyword_routing.join(links, "message_id")
        .join(model_routing, "reply_id")
        .groupBy("folder_id")
        .agg(
            F.count("*").alias("n_answered"),
            F.count_if(F.isnull("model_intent")).alias("n_unparsed"),
            F.count_if(F.isnotnull("dataset") & F.isnull("model_choice")).alias(
                "n_unknown_dataset"
            ),
            F.count_if(F.col("intent") == F.col("model_intent")).alias("n_same_intent"),
            F.count(same_choice).alias("n_both_chose"),
            F.count_if(same_choice).alias("n_same_choice"),
        )
    )
