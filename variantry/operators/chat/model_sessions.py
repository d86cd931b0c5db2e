"""Replay hosted-model sessions from their logged replies and rebuild the model's context for each turn."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from variantry.functions.text import strip
from variantry.operators.catalog import filter_visible_entries, with_experiment_id
from variantry.operators.chat.candidates import Candidates, paged_listing
from variantry.operators.chat.messages import (
    HISTORY_LENGTH,
    MESSAGE_ORDER,
    SESSION,
    reply_links,
    request_text,
    typed_number,
)
from variantry.operators.chat.replay import with_actions
from variantry.operators.chat.replies import with_reply_fields
from variantry.scaling.hot_keys import join_lookup
from variantry.scaling.ordered import with_running_aggregates, total
from variantry.scaling.scratch import materialize

_INTENT = """
    CASE WHEN reply.intent IN ('exit', 'greeting', 'help') THEN reply.intent
         WHEN NOT reply.intent <=> 'analyze' THEN 'unclear'
         WHEN reply.dataset != '' THEN 'analyze'
         WHEN array_size(reply.ambiguous) > 0 THEN 'ambiguous'
         ELSE 'no_match'
    END"""


def replay_model_sessions(messages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per non-blank user message with its ``action``, for sessions that have an assistant message.

    The action comes from the reply directly after the message, unless the message is a number that answers an open
    candidate list. The named or selected file is looked up as of the reply that mentions it, giving ``file_name``
    and ``experiment_id``; if it was not available then, the action is 'not_found'. ``reply_parsed`` indicates
    whether the reply was a JSON object.
    """
    model_sessions = (
        messages.filter("speaker = 'assistant'").select(*SESSION).distinct()
    )
    session_messages = materialize(
        join_lookup(messages, model_sessions, SESSION, "semi").distinct(), "messages"
    )
    replies = with_reply_fields(
        session_messages.filter("speaker = 'assistant'")
    ).selectExpr(
        "message_id AS reply_id",
        "struct(parsed, intent, dataset, ambiguous, folder_id, sent_at) AS reply",
    )
    requests = session_messages.filter(request_text().isNotNull()).select(
        *SESSION, *MESSAGE_ORDER, typed_number(request_text()).alias("number")
    )
    turns = requests.join(
        reply_links(session_messages).join(replies, "reply_id"), "message_id", "left"
    )
    intents = turns.withColumn("intent", F.expr(_INTENT))
    actions = with_actions(
        intents.withColumn(
            "n_listed", F.expr("IF(intent = 'ambiguous', size(reply.ambiguous), 0L)")
        )
    )

    candidate_lists = actions.filter("intent = 'ambiguous'").selectExpr(
        "message_id AS list_id", "reply"
    )
    picks = (
        actions.filter("action = 'pick'")
        .select("message_id", "list_id", "number")
        .join(candidate_lists, "list_id")
    )
    lookup_columns = ["message_id", "reply.folder_id", "reply.sent_at"]
    files = (
        actions.filter("action = 'analyze'")
        .selectExpr(*lookup_columns, "reply.dataset AS file_name")
        .union(
            picks.selectExpr(
                *lookup_columns, "element_at(reply.ambiguous, int(number))"
            )
        )
    )
    resolved_files = with_experiment_id(
        files, filter_visible_entries(catalog), known_at="sent_at"
    ).select("message_id", "file_name", "experiment_id")
    return actions.join(resolved_files, "message_id", "left").selectExpr(
        *SESSION,
        *MESSAGE_ORDER,
        "IF(file_name IS NOT NULL AND experiment_id IS NULL, 'not_found', action) AS action",
        "file_name",
        "experiment_id",
        "n_open",
        "list_id",
        "reply.parsed IS TRUE AS reply_parsed",
    )


def build_turn_contexts(
    replayed: DataFrame, messages: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Build the context and prompt for each message sent to the model.

    ``replayed`` is the output of :func:`replay_model_sessions` plus each analysis's ``status``, ``recommendation``
    and ``winning_variant``. A turn's earlier results are a prefix of its session's results, so they are collected
    once per session and sliced per turn.
    """
    is_model_turn = "action != 'ignored' AND list_id IS NULL"
    aggregates = {
        "n_results": total("bigint(status <=> 'analyzed')"),
        "n_exchanges": total(f"bigint({is_model_turn} AND reply_parsed)"),
    }
    running_counts = materialize(
        with_running_aggregates(replayed, SESSION, MESSAGE_ORDER, **aggregates),
        "counted-turns",
    )
    session_results = (
        running_counts.filter("status = 'analyzed'").groupBy(*SESSION).agg(F.expr("""
        sort_array(collect_list(struct(n_results, struct(file_name, recommendation, winning_variant) AS run))).run
        AS results"""))
    )
    bodies = messages.filter("speaker = 'user'").select(
        "message_id", "folder_id", strip("body").alias("body")
    )
    turns = materialize(
        running_counts.filter(is_model_turn).join(bodies.distinct(), "message_id"),
        "model-turns",
    )

    folder_searches = turns.selectExpr(
        "message_id",
        "folder_id",
        "sent_at",
        "folder_id AS search",
        "string(NULL) AS command",
    )
    candidates = Candidates.of_whole_folders(paged_listing(catalog)).with_intent(
        folder_searches
    )
    datasets = candidates.selectExpr(
        "message_id", "array_distinct(candidates) AS datasets"
    )
    contexts = join_lookup(
        turns.join(datasets, "message_id"), session_results, SESSION, "left"
    ).selectExpr(
        "message_id",
        *SESSION,
        "datasets",
        "nvl(slice(results, 1, int(n_results)), array()) AS earlier_results",
        f"least(1 + 2 * n_exchanges + n_results, {HISTORY_LENGTH}) AS n_remembered",
        "body",
    )
    return contexts.withColumn("prompt", _build_prompt()).drop("body")


def _build_prompt() -> Column:
    def format_numbered_list(title: str, lines_sql: str) -> str:
        return rf"concat_ws('\n', '{title}', transform({lines_sql}, (line, i) -> concat(i + 1, '. ', line)))"

    result_line_sql = "concat(run.file_name, ': ', run.recommendation, ', won by ', run.winning_variant)"
    results_sql = f"transform(earlier_results, run -> {result_line_sql})"
    return F.expr(rf"""concat_ws('\n\n',
        IF(size(datasets) > 0, {format_numbered_list("Datasets on offer:", "datasets")}, 'No dataset is on offer.'),
        IF(size(earlier_results) > 0, {format_numbered_list("Results so far in this session:", results_sql)}, NULL),
        'The user says:\n' || body)""")
