"""Queries over chat sessions with the analysis assistant."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from variantry.operators.chat import (
    audit,
    intents,
    keywords,
    messages,
    replay,
    replies,
    resolution,
)
from variantry.queries.common import SPACE_SQL, read_catalog_entries
from variantry.scaling.scratch import materialize
from variantry.sources.tables import read_table

# One in every N sessions is held out from training to evaluate the classifier.
_HOLDOUT_MODULUS = 5

_EXITS_SQL = "('exit', 'quit', 'bye', 'sair', 'q', 'tchau', 'adeus')"
_GREETINGS_SQL = "('hi', 'hello', 'hey', 'oi', 'olá', 'ola', 'help', 'ajuda')"

KEYWORD_MATCHES_SQL = f"""
    WITH requests AS (
        SELECT DISTINCT message_id, folder_id, sent_at,
               lower(regexp_replace(body, '^{SPACE_SQL}+|{SPACE_SQL}+$', '', 'g')) AS request
        FROM chat_messages WHERE speaker = 'user' AND request != ''),
    tokens AS (
        SELECT *, unnest(regexp_split_to_array(request, '{SPACE_SQL}|[_-]')) AS token FROM requests
        WHERE request NOT IN {_EXITS_SQL} AND request NOT IN {_GREETINGS_SQL}),
    matches AS (
        SELECT message_id, list_sort(list(DISTINCT file_name)) AS files, min(experiment_id) AS only_match
        FROM tokens JOIN experiment_catalog USING (folder_id)
        WHERE length(token) >= 2 AND suffix(file_name, '.csv') AND added_at <= sent_at
          AND contains(lower(file_name), token)
        GROUP BY 1)
    SELECT message_id,
           CASE WHEN request IN {_EXITS_SQL} THEN 'exit'
                WHEN request IN {_GREETINGS_SQL} THEN 'greeting'
                WHEN files IS NULL THEN 'unclear' WHEN len(files) = 1 THEN 'analyze' ELSE 'ambiguous' END AS intent,
           IF(len(files) = 1, only_match, NULL) AS experiment_id, coalesce(files, []) AS candidates
    FROM requests LEFT JOIN matches USING (message_id)"""


def match_chat_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each user message's intent by keyword and find the candidate datasets in its folder.

    Returns one row per non-blank user message. Unless the message is only an exit word or a greeting, its
    ``candidates`` are the datasets available at send time whose name contains one of its tokens. The ``intent`` is
    'unclear' for no candidates, 'analyze' for one and 'ambiguous' for several.
    """
    requests, candidates = keywords.match_requests(
        _read_messages(spark, tables_dir), read_catalog_entries(spark, tables_dir)
    )
    return candidates.with_intent(requests).select(
        "message_id", "intent", "experiment_id", "candidates"
    )


def replay_chat_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay each session and return the action for every user message, resolving numbered selections.

    An ambiguous request opens a candidate list. A numeric reply is then a 'pick' or 'out_of_range'; any other
    message closes the list and is handled according to its intent. Messages after an exit are 'ignored'.
    ``n_open`` is the number of candidates still pending after the message.
    """
    replayed = replay.replay_by_keywords(
        _read_messages(spark, tables_dir), read_catalog_entries(spark, tables_dir)
    )
    return replayed.select(
        "message_id", "session_id", "action", "experiment_id", "n_open"
    )


TRIMMED_HISTORY_SQL = """
    SELECT message_id, session_id,
           row_number() OVER (PARTITION BY session_id ORDER BY sent_at, message_id) - n_dropped AS slot_no,
           speaker, body, n_dropped
    FROM (
        SELECT *, greatest(count(*) OVER (PARTITION BY session_id) - 40, 0) AS n_dropped
        FROM (SELECT DISTINCT * FROM chat_messages))
    QUALIFY slot_no >= 1"""


def trim_chat_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trim each session's history to its last 40 messages.

    Returns one row per retained message from either speaker, numbered oldest first by ``slot_no``. ``n_dropped``
    is the number of messages trimmed from the session.
    """
    return messages.last_messages(_read_messages(spark, tables_dir))


def parse_model_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the hosted model's raw replies into structured intents and validate their datasets against the catalog.

    Returns one row per assistant message. ``parsed`` is true if the reply is a single JSON object, with or without
    code fences; otherwise the intent is 'unclear'. ``experiment_id`` is null if the model named a file that was
    not available in the folder at the time.
    """
    return replies.validate_replies(
        _read_messages(spark, tables_dir), read_catalog_entries(spark, tables_dir)
    )


def resolve_chat_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve each free-form request to the dataset it references by name, by position or as "the previous one".

    Returns one row per non-blank user message, in English or Portuguese. See
    :mod:`variantry.operators.chat.resolution` for the ``basis`` values.
    """
    return resolution.resolve_requests(
        _read_messages(spark, tables_dir), read_catalog_entries(spark, tables_dir)
    )


def resolve_freeform_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve the dataset, if any, referenced by each message in the free-form sessions. Many are just small talk.

    Returns one row per non-blank message. Uses the same rules as :func:`resolve_chat_references`, except that an
    exit message does not end the session.
    """
    freeform_messages = read_table(spark, tables_dir, "freeform_messages").withColumn(
        "speaker", F.lit("user")
    )
    return resolution.resolve_requests(
        freeform_messages, read_catalog_entries(spark, tables_dir), ends_at_exit=False
    )


def learn_chat_intents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a classifier on the hosted model's logged replies and predict the intent of every user message.

    Returns one row per non-blank user message. ``logged_intent`` comes from the reply immediately after it, if any.
    One in five sessions is ``held_out`` from training; compare their logged and predicted intents to evaluate the
    classifier.
    """
    labelled = materialize(
        intents.label_requests(_read_messages(spark, tables_dir)), "labelled"
    )
    requests = labelled.withColumn(
        "held_out", F.col("session_id") % _HOLDOUT_MODULUS == 0
    )
    predictions = intents.with_prediction(
        requests, intents.train(requests.filter("NOT held_out"))
    )
    return predictions.select(
        "message_id", "logged_intent", "held_out", "predicted_intent"
    )


def audit_chat_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure the hosted model's reliability and how well the keyword matcher could replace it.

    Returns one row per folder, aggregated over the requests the model answered. ``n_unparsed`` counts replies that
    were not a JSON object, and ``n_unknown_dataset`` those that named an unavailable file. ``n_same_intent`` counts
    requests where the model and matcher agree on the intent, and ``n_same_choice`` those among ``n_both_chose``
    where both selected the same dataset.
    """
    return audit.compute_routing_agreement(
        _read_messages(spark, tables_dir), read_catalog_entries(spark, tables_dir)
    )


def _read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "chat_messages")
