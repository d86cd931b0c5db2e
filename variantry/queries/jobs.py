"""End-to-end jobs from :mod:`variantry.plans`, run against the input tables."""

from pyspark.sql import DataFrame, SparkSession

from variantry.plans import catalog_jobs, request_jobs
from variantry.queries.common import (
    read_catalog_entries,
    resolve_output_dir,
    read_text_rows,
)
from variantry.settings import AnalysisSettings
from variantry.sources.tables import read_table

# Default for jobs that include the run time in their output. Fixed so that results are deterministic.
NOMINAL_RUN_TIME = "2026-01-01T00:00:00Z"


def analyze_experiments(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline for each catalog experiment, from raw rows to recommendation, report and log entry.

    Returns one row per catalog entry. ``status`` is 'analyzed', with the results of ``decide_experiments``, or
    'invalid', without them. ``period_days`` is the maximum row count across variants. Findings, metrics, tests,
    decisions, chart data, reports with their charts, and log rows are written to ``output_dir``.
    """
    outcomes = catalog_jobs.analyze_catalog(
        *_load_experiment_inputs(spark, tables_dir),
        resolve_output_dir(spark, output_dir)
    )
    return outcomes.select(
        "experiment_id",
        "experiment_name",
        "partner",
        "status",
        "n_variants",
        "period_days",
        "test_method",
        "significant",
        "recommendation",
        "winning_variant",
        "winner_net_revenue",
        "confidence",
    )


def prepare_experiment_rows(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the rows of valid experiments with parsed dates and amounts, net revenue and seven ratios.

    Validation is all-or-nothing per experiment: warnings are allowed, but any error routes the experiment to the
    ``refused_experiments`` table. Per-buyer amounts are rounded to two decimals and rates to four.
    ``cashback_pct`` is relative to commission; ``commission_pct`` and ``net_margin`` are relative to sales.
    """
    return catalog_jobs.prepare_rows(
        read_text_rows(spark, tables_dir), resolve_output_dir(spark, output_dir)
    )


def publish_reports(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one Markdown report per analyzed experiment, overwriting any existing report with the same name.

    Returns one row per written file, with its ``markdown``. If report names collide within a folder, the most
    recently added experiment is kept and ``n_replaced`` counts the others.
    """
    reports = catalog_jobs.publish_catalog_reports(
        *_load_experiment_inputs(spark, tables_dir),
        resolve_output_dir(spark, output_dir)
    )
    return reports.select(
        "folder_id",
        "report_file",
        "experiment_id",
        "n_replaced",
        "recommendation",
        "markdown",
    )


def publish_report_packages(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    run_time: str = NOMINAL_RUN_TIME,
    confidence_level: float = 0.95,
) -> DataFrame:
    """Publish each analysis as a package containing a Portuguese report, four charts and a JSON result.

    Returns one row per report, as in ``publish_reports``. ``chart_files`` lists the PNG images embedded in
    ``markdown``, and ``n_intervals`` counts the confidence intervals in ``result_json``. An existing package with
    the same name is overwritten. If storage requires a different file name, links and ``output_files`` use it.
    """
    settings = AnalysisSettings(
        confidence_level=confidence_level, language="Portuguese"
    )
    return catalog_jobs.publish_packages(
        *_load_experiment_inputs(spark, tables_dir),
        resolve_output_dir(spark, output_dir),
        settings,
        run_time
    )


def publish_charts(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Render each valid experiment's four bar charts as one SVG image for slides and wiki pages.

    Returns one row per written file, with its ``svg``. Images are written to ``plots/`` next to the folder's
    reports. Files with the same name are overwritten, following the same rules as reports.
    """
    images = catalog_jobs.publish_catalog_charts(
        *_load_experiment_inputs(spark, tables_dir),
        resolve_output_dir(spark, output_dir)
    )
    return images.select("folder_id", "chart_file", "experiment_id", "svg")


def append_experiment_log(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    run_time: str = NOMINAL_RUN_TIME,
) -> DataFrame:
    """Append one row per analyzed experiment to the experiment log, then read back and return the log.

    The log is a CSV with ten string columns. Existing rows are returned unchanged. ``is_new`` flags the rows
    added by this run, which are timestamped with ``run_time``.
    """
    experiment_log = read_table(spark, tables_dir, "experiment_log")
    return catalog_jobs.log_catalog(
        *_load_experiment_inputs(spark, tables_dir),
        resolve_output_dir(spark, output_dir),
        earlier_log=experiment_log,
        run_time=run_time
    )


def export_results_json(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    run_time: str = NOMINAL_RUN_TIME,
) -> DataFrame:
    """Export each analyzed experiment's full result as a nested JSON document for downstream tools.

    Returns one row per document. ``result_json`` contains the labels, the decision with its reasons and risks,
    per-variant metrics and all test results. The other columns expose selected fields for filtering.
    """
    return catalog_jobs.export_documents(
        *_load_experiment_inputs(spark, tables_dir),
        resolve_output_dir(spark, output_dir),
        run_time=run_time
    )


def resume_unlogged_analyses(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resume an interrupted run by analyzing, reporting and logging only experiments missing from the log.

    An entry is skipped if its experiment name exactly matches that of any log row. Returns one row per remaining
    entry, with its outcome. The job can be interrupted and rerun without creating duplicate log rows.
    """
    experiment_log = read_table(spark, tables_dir, "experiment_log")
    outcomes = catalog_jobs.resume_catalog(
        *_load_experiment_inputs(spark, tables_dir),
        experiment_log,
        resolve_output_dir(spark, output_dir)
    )
    return outcomes.select(
        "experiment_id",
        "experiment_name",
        "status",
        "recommendation",
        "winning_variant",
    )


def serve_analysis_requests(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process queued analysis requests and return the outcome or failure reason for each.

    Returns one row per request, with retries deduplicated. The basename of the requested path must match a file
    that existed in the request's folder at request time. ``status`` is 'not_found', 'unsupported_format',
    'invalid' or 'success'. Labels left empty by the caller are derived from the file name.
    """
    requests = read_table(spark, tables_dir, "analysis_requests")
    return request_jobs.serve_requests(
        requests,
        *_load_experiment_inputs(spark, tables_dir),
        resolve_output_dir(spark, output_dir)
    )


def run_chat_analyses(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the analyses that users request or select in chat, and record each session's run history.

    Returns one row per message that triggers an analysis, numbered within its session by ``run_no``.
    ``previous_experiment_id`` is the experiment from the session's last successful run before that message.
    """
    messages = read_table(spark, tables_dir, "chat_messages")
    return request_jobs.run_chat_sessions(
        messages,
        *_load_experiment_inputs(spark, tables_dir),
        resolve_output_dir(spark, output_dir)
    )


def run_model_sessions(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay chat sessions from the hosted model's logged replies and run the analyses they trigger.

    Returns one row per non-blank user message in sessions with replies. ``action`` is the action requested by the
    next reply, or 'pick' or 'out_of_range' for a selection from the model's option list. ``n_open`` counts the
    remaining options. An unusable reply yields 'unclear' and an unknown file yields 'not_found'. The session
    continues in both cases, and also after an 'invalid' experiment.
    """
    messages = read_table(spark, tables_dir, "chat_messages")
    return request_jobs.run_model_sessions(
        messages,
        *_load_experiment_inputs(spark, tables_dir),
        resolve_output_dir(spark, output_dir)
    )


def chat_turn_contexts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the hosted model's context for each turn: available datasets, previous results and the user message.

    Returns one row per ``run_model_sessions`` message sent to the model. Both lists are untruncated snapshots as
    of the send time. ``n_remembered`` is the number of history entries sent with the ``prompt``, capped at 40.
    """
    return request_jobs.build_model_turn_contexts(
        read_table(spark, tables_dir, "chat_messages"),
        *_load_experiment_inputs(spark, tables_dir)
    )


def _load_experiment_inputs(
    spark: SparkSession, tables_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_catalog_entries(spark, tables_dir), read_text_rows(spark, tables_dir)
