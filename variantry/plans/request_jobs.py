"""Jobs that run analyses requested through a request queue or in chat sessions.

Each experiment is analyzed once per job, regardless of how many requests reference it. Requests may be heavily
skewed toward one experiment, so results are joined back to them with skew-aware lookups.
"""

import secrets

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from variantry.functions.names import has_csv_suffix
from variantry.operators.catalog import resolve_requests, rows_of
from variantry.operators.chat.messages import MESSAGE_ORDER, SESSION
from variantry.operators.chat.model_sessions import (
    replay_model_sessions,
    build_turn_contexts,
)
from variantry.operators.chat.replay import replay_by_keywords
from variantry.operators.reporting.documents import (
    DOCUMENT_SCHEMA,
    document,
    build_nested_results,
)
from variantry.plans import publishing
from variantry.plans.validated import ValidatedAnalysis
from variantry.scaling.concurrency import run_concurrently
from variantry.scaling.hot_keys import SkewAwareLookup, join_lookup
from variantry.scaling.ordered import (
    last_non_null_aggregate,
    with_running_aggregates,
    total,
)
from variantry.scaling.scratch import materialize
from variantry.settings import DEFAULT_SETTINGS, AnalysisSettings
from variantry.sources.experiment_log import (
    append_to_log,
    build_log_rows,
    format_log_time,
)
from variantry.sources.store import Store

_RESPONSE_COLUMNS = (
    "experiment_name",
    "partner",
    "report_file",
    "recommendation",
    "winning_variant",
    "confidence",
)
_REQUEST_STATUS = """
    CASE WHEN experiment_id IS NULL THEN 'not_found'
         WHEN NOT is_csv THEN 'unsupported_format'
         WHEN recommendation IS NULL THEN 'invalid'
         ELSE 'success'
    END AS status"""

_RUN_COLUMNS = (*SESSION, *MESSAGE_ORDER, "experiment_id")
_RUN_SUMMARY_COLUMNS = (
    "partner",
    "status",
    "n_variants",
    "significant",
    "recommendation",
    "winning_variant",
    "confidence",
)
_MODEL_TURN_COLUMNS = ("message_id", *SESSION, "action", "experiment_id", "n_open")
_TURN_OUTCOME_COLUMNS = ("status", "recommendation", "winning_variant")


def serve_requests(
    requests: DataFrame,
    catalog: DataFrame,
    rows: DataFrame,
    output_dir: str,
    settings: AnalysisSettings = DEFAULT_SETTINGS,
    run_time: str | None = None,
) -> DataFrame:
    """Process the requests not yet answered in ``output_dir`` and return the new answers.

    Writes one JSON response per request, including failures. Successful requests also produce a report and one
    log row. The job is idempotent: retried requests, in the same queue or a later job, write nothing new.
    """
    store, run_time = Store(requests.sparkSession, output_dir), format_log_time(
        run_time
    )
    with store.new_load() as load:
        new_requests = store.unseen(
            resolve_requests(requests, catalog), "answers", ["request_id"]
        )
        labelled = publishing.to_entries(new_requests).withColumn(
            "is_csv", has_csv_suffix("file_name")
        )
        entries = materialize(
            labelled.withColumnRenamed("requested_at", "added_at"), "requests"
        )
        eligible_requests = entries.filter("experiment_id IS NOT NULL AND is_csv")
        analysis = ValidatedAnalysis(
            eligible_requests, rows_of(rows, eligible_requests), settings
        )

        outcomes = join_lookup(
            entries, analysis.results, ["experiment_id"], "left"
        ).selectExpr("*", _REQUEST_STATUS)
        answers = outcomes.selectExpr(
            "request_id",
            "experiment_id",
            "status",
            *(
                f"CASE WHEN status = 'success' THEN {column} END AS {column}"
                for column in _RESPONSE_COLUMNS
            ),
        )
        stored_answers, *_ = run_concurrently(
            store.spark,
            lambda: load.write("answers", answers),
            lambda: publishing.write_reports(
                store,
                analysis,
                _get_latest_requests(outcomes),
                many_per_experiment=True,
            ),
            lambda: _build_responses(
                analysis, eligible_requests, outcomes, run_time
            ).write.text(load.path("responses")),
            lambda: append_to_log(load, build_log_rows(outcomes, run_time)),
        )
    return stored_answers


def serve_path(
    catalog: DataFrame,
    rows: DataFrame,
    output_dir: str,
    folder_id: int,
    dataset_path: str,
    experiment_name: str | None = None,
    partner: str | None = None,
    settings: AnalysisSettings = DEFAULT_SETTINGS,
) -> Row:
    """Run :func:`serve_requests` for one ad hoc request, with a negative ``request_id`` to avoid queue collisions."""
    request_row = (
        -1 - secrets.randbits(62),
        folder_id,
        dataset_path,
        experiment_name,
        partner,
    )
    schema = "request_id bigint, folder_id bigint, dataset_path string, experiment_name string, partner string"
    request = catalog.sparkSession.createDataFrame([request_row], schema).withColumn(
        "requested_at", F.current_timestamp()
    )
    return serve_requests(request, catalog, rows, output_dir, settings).first()


def read_responses(store: Store) -> DataFrame:
    """Read the JSON responses with an explicit nested schema."""
    schema = f"request_id bigint, dataset_path string, reasons array<string>, {DOCUMENT_SCHEMA}"
    return store.read("responses", store.spark.read.format("json").schema(schema))


def run_chat_sessions(
    messages: DataFrame,
    catalog: DataFrame,
    rows: DataFrame,
    output_dir: str,
    settings: AnalysisSettings = DEFAULT_SETTINGS,
    run_time: str | None = None,
) -> DataFrame:
    """Run every analysis that users request or select, and return each session's numbered run history.

    A failed run is recorded, but it does not update ``previous_experiment_id`` or end the session.
    Writes a report for each analyzed experiment and logs each successful run exactly once.
    """
    store = Store(messages.sparkSession, output_dir)
    with store.new_load() as load:
        analysis_turns = replay_by_keywords(messages, catalog).filter(
            "action IN ('analyze', 'pick')"
        )
        requested_runs = materialize(analysis_turns.select(*_RUN_COLUMNS), "asked")
        analysis, entries = _analyze_requested_experiments(
            requested_runs, catalog, rows, settings
        )
        outcomes = join_lookup(
            requested_runs, analysis.outcomes(entries), ["experiment_id"]
        )
        new_outcomes = store.unseen(outcomes, "chat_runs", ["message_id", "status"])
        runs, *_ = run_concurrently(
            store.spark,
            lambda: load.write("chat_runs", _number_runs(outcomes)),
            lambda: publishing.write_latest_reports(store, analysis, entries),
            lambda: append_to_log(load, build_log_rows(new_outcomes, run_time)),
        )
    return runs


def run_model_sessions(
    messages: DataFrame,
    catalog: DataFrame,
    rows: DataFrame,
    output_dir: str,
    settings: AnalysisSettings = DEFAULT_SETTINGS,
    run_time: str | None = None,
) -> DataFrame:
    """Replay sessions from the hosted model's logged replies, and return every turn with its analysis outcome.

    Writes a report for each analyzed experiment and logs each successful run exactly once.
    """
    store = Store(messages.sparkSession, output_dir)
    with store.new_load() as load:
        replayed_turns = materialize(
            replay_model_sessions(messages, catalog), "followed"
        )
        analysis, entries = _analyze_requested_experiments(
            replayed_turns, catalog, rows, settings
        )
        outcomes = join_lookup(
            replayed_turns.drop("file_name"),
            analysis.outcomes(entries),
            ["experiment_id"],
            "left",
        )
        new_outcomes = store.unseen(outcomes, "model_turns", ["message_id", "status"])
        turns, *_ = run_concurrently(
            store.spark,
            lambda: load.write(
                "model_turns",
                outcomes.select(*_MODEL_TURN_COLUMNS, *_TURN_OUTCOME_COLUMNS),
            ),
            lambda: publishing.write_latest_reports(store, analysis, entries),
            lambda: append_to_log(load, build_log_rows(new_outcomes, run_time)),
        )
    return turns


def build_model_turn_contexts(
    messages: DataFrame,
    catalog: DataFrame,
    rows: DataFrame,
    settings: AnalysisSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the model's context for each turn of :func:`run_model_sessions`. Runs analyses without publishing them."""
    replayed_turns = materialize(replay_model_sessions(messages, catalog), "followed")
    analysis, entries = _analyze_requested_experiments(
        replayed_turns, catalog, rows, settings, every_pair=False
    )
    outcomes = analysis.outcomes(entries).select(
        "experiment_id", *_TURN_OUTCOME_COLUMNS
    )
    return build_turn_contexts(
        join_lookup(replayed_turns, outcomes, ["experiment_id"], "left"),
        messages,
        catalog,
    )


def _analyze_requested_experiments(
    turns: DataFrame,
    catalog: DataFrame,
    rows: DataFrame,
    settings: AnalysisSettings,
    every_pair: bool = True,
) -> tuple[ValidatedAnalysis, DataFrame]:
    """Return the analysis and catalog entries for only the experiments referenced in ``turns``."""
    experiment_lookup = SkewAwareLookup(
        turns.select("experiment_id").dropna().distinct(), ["experiment_id"]
    )
    analysis = ValidatedAnalysis(
        experiment_lookup.table,
        experiment_lookup.join(rows, "semi"),
        settings,
        every_pair,
    )
    return analysis, publishing.to_entries(
        experiment_lookup.join(catalog, "semi", is_skewed=False)
    )


def _number_runs(outcomes: DataFrame) -> DataFrame:
    """Number each session's runs in order and add the last experiment successfully analyzed before each run."""
    history = with_running_aggregates(
        outcomes.select(*_RUN_COLUMNS, *_RUN_SUMMARY_COLUMNS),
        SESSION,
        MESSAGE_ORDER,
        n_before=total("1L"),
        previous_experiment_id=last_non_null_aggregate(
            "IF(status = 'analyzed', experiment_id, NULL)"
        ),
    )
    return history.selectExpr(
        "message_id",
        "session_id",
        "n_before + 1 AS run_no",
        "experiment_id",
        *_RUN_SUMMARY_COLUMNS,
        "previous_experiment_id",
    )


def _get_latest_requests(outcomes: DataFrame) -> DataFrame:
    """Return the latest successful request for each report, which determines the report's content."""
    successes = outcomes.filter("status = 'success'").select(
        *publishing.REPORT_KEY,
        "request_id",
        "added_at",
        "experiment_id",
        "experiment_name",
        "partner",
    )
    return publishing.deduplicate_report_entries(successes, tie_break="request_id")


def _build_responses(
    analysis: ValidatedAnalysis,
    eligible_requests: DataFrame,
    outcomes: DataFrame,
    run_time: str,
) -> DataFrame:
    """Build one JSON string per request: the result document on success, or the status and reasons on failure."""
    results = join_lookup(
        eligible_requests, build_nested_results(analysis), ["experiment_id"]
    )
    successes = results.select(document(run_time, "request_id", "dataset_path"))
    reasons = analysis.checked.filter("size(errors) > 0").selectExpr(
        "experiment_id", "errors.check_code AS reasons"
    )
    failures = join_lookup(
        outcomes.filter("status != 'success'"), reasons, ["experiment_id"], "left"
    )
    return successes.union(
        failures.selectExpr(
            "to_json(struct(request_id, dataset_path, status, reasons))"
        )
    )
