"""Command-line interface. ``python -m variantry --help`` lists the commands."""

import argparse
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from variantry.plans import catalog_jobs, folder_jobs, register_jobs, request_jobs
from variantry.queries import (
    chat,
    comparisons,
    diagnostics,
    files,
    jobs,
    over_time,
    quality,
    recommendations,
    reports,
    variants,
)
from variantry.scaling.scratch import scratch_scope
from variantry.session import build_session
from variantry.settings import DEFAULT_SETTINGS, LANGUAGES, AnalysisSettings
from variantry.sources.csv_folders import list_deliveries, read_deliveries
from variantry.sources.experiment_log import format_log_time
from variantry.sources.store import Store
from variantry.sources.tables import read_feed, read_table
from variantry.streaming import folder_watch, observations, sessions, text_rows

_QUERY_MODULES = (
    jobs,
    files,
    quality,
    variants,
    comparisons,
    diagnostics,
    recommendations,
    over_time,
    reports,
    chat,
)

# Stream name -> (function that starts the stream, source table).
_STREAMS = {
    "metrics": (observations.track_metrics, "variant_days"),
    "weeks": (observations.track_weeks, "variant_days"),
    "decisions": (observations.track_decisions, "variant_days"),
    "validity": (text_rows.track_validity, "experiment_rows"),
    "sessions": (sessions.track_sessions, "chat_messages"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.action is _list:
        return _list()
    if (
        options.action is _stream
        and options.stream == "sessions"
        and not options.tables
    ):
        parser.error("the sessions stream needs --tables")
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with scratch_scope(spark):
            return options.action(spark, options) or 0
    except FileNotFoundError as error:
        parser.exit(1, f"{error}\n")


def get_builtin_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public query functions in :mod:`variantry.queries`, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def _file(spark: SparkSession, options: argparse.Namespace) -> int:
    """Analyze one CSV file and print its result as JSON."""
    labels = options.name, options.partner
    return _print_answer(
        folder_jobs.analyze_file(
            spark, options.input, options.output, *labels, _build_settings(options)
        )
    )


def _folder(spark: SparkSession, options: argparse.Namespace) -> None:
    """Analyze the latest version of every file under a folder."""
    _print_outcome_counts(
        folder_jobs.analyze_folder(
            spark, options.input, options.output, **vars(_build_settings(options))
        )
    )


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Analyze the files added or replaced under a folder since the last run."""
    folder_watch.watch_folder(
        spark, options.input, options.output, _build_settings(options), options.every
    )
    _print_outcome_counts(
        folder_watch.read_delivery_results(Store(spark, options.output))
    )


def _tables(spark: SparkSession, options: argparse.Namespace) -> None:
    """Analyze the experiments in a folder's experiment_catalog and experiment_rows tables."""
    catalog_df, rows_df = _read_catalog_and_rows(spark, options)
    if options.experiment is None:
        _print_outcome_counts(
            catalog_jobs.analyze_catalog(
                catalog_df, rows_df, options.output, _build_settings(options)
            )
        )
    else:
        entry_args = options.experiment, options.name, options.partner
        _print_outcome_counts(
            catalog_jobs.analyze_entry(
                catalog_df,
                rows_df,
                options.output,
                *entry_args,
                _build_settings(options),
            )
        )


def _request(spark: SparkSession, options: argparse.Namespace) -> int:
    """Look up an experiment in the catalog by path, analyze it and print the response as JSON."""
    request_args = options.folder_id, options.path, options.name, options.partner
    response = request_jobs.serve_path(
        *_read_catalog_and_rows(spark, options),
        options.output,
        *request_args,
        _build_settings(options),
    )
    return _print_answer(response.asDict())


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest all usable files under a folder into one table of raw rows, and quarantine the rest."""
    print(
        f"Loaded {folder_jobs.ingest_folder(spark, options.input, options.output).count()} rows."
    )


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert the files under a folder into a row table, keeping the latest usable version of each."""
    register_jobs.merge_deliveries(
        read_deliveries(list_deliveries(spark, options.input)), options.output
    )
    register_jobs.read_file_registry(Store(spark, options.output)).show()


def _register(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a folder's experiment_log table into the registry of latest results per experiment."""
    register_jobs.read_latest_results(
        read_table(spark, options.input, "experiment_log"), options.output
    )
    register_jobs.latest_results(Store(spark, options.output)).show()


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally update a table from the Parquet files that arrive in a folder."""
    start_stream, table_name = _STREAMS[options.stream]
    stream_kwargs = {
        "store": Store(spark, options.output),
        "every": f"{options.every} seconds" if options.every else None,
    }
    if options.stream == "decisions":
        stream_kwargs["settings"] = _build_settings(options)
    if options.stream == "sessions":
        stream_kwargs["catalog"] = read_table(
            spark, options.tables, "experiment_catalog"
        )
    start_stream(
        read_feed(spark, options.input, table_name, options.files_per_batch),
        **stream_kwargs,
    ).awaitTermination()


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a built-in query on a folder of tables, and store its result under the query's name."""
    query = get_builtin_queries()[options.query]
    candidate_kwargs = {"output_dir": options.output, "run_time": format_log_time()}
    query_params = inspect.signature(query).parameters
    result_df = query(
        spark,
        options.input,
        **{
            name: value
            for name, value in candidate_kwargs.items()
            if name in query_params
        },
    )
    with Store(spark, options.output).new_load() as load:
        load.write(options.query, result_df).show()
    print(f"Stored in {load.path(options.query)}")


def _list() -> int:
    """List the built-in queries."""
    for name, query in get_builtin_queries().items():
        print(f"{name:31}{query.__doc__.splitlines()[0]}")
    return 0


def _read_catalog_and_rows(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, options.input, "experiment_catalog"), read_table(
        spark, options.input, "experiment_rows"
    )


def _print_answer(response: dict) -> int:
    print(json.dumps(response, ensure_ascii=False, indent=2))
    return int(response["status"] != "success")


def _print_outcome_counts(outcomes_df: DataFrame) -> None:
    outcomes_df.groupBy("status", "recommendation").count().orderBy(
        "status", "recommendation"
    ).show(truncate=False)


def _build_settings(options: argparse.Namespace) -> AnalysisSettings:
    return AnalysisSettings(
        options.alpha,
        options.confidence,
        narrator=options.narrator,
        language=options.language,
    )


def _probability(text: str) -> float:
    if not 0 < float(text) < 1:
        raise argparse.ArgumentTypeError(
            f"must lie strictly between 0 and 1, got {text}"
        )
    return float(text)


def _build_parser() -> argparse.ArgumentParser:
    arg_specs = {
        "query": {
            "choices": get_builtin_queries(),
            "metavar": "QUERY",
            "help": "a name that 'list' shows",
        },
        "stream": {"choices": _STREAMS, "help": "what to keep current"},
        "input": {"help": "where to read from"},
        "output": {"help": "folder for tables, reports and the experiment log"},
        "folder_id": {"type": int, "help": "the catalogue folder to look in"},
        "path": {"help": "of the experiment's file; only its last part counts"},
        "--alpha": {
            "type": _probability,
            "default": DEFAULT_SETTINGS.significance_level,
            "help": "significance level",
        },
        "--confidence": {
            "type": _probability,
            "default": DEFAULT_SETTINGS.confidence_level,
            "help": "of intervals",
        },
        "--narrator": {
            "type": pkgutil.resolve_name,
            "metavar": "MODULE:FUNCTION",
            "help": "opens a language model",
        },
        "--language": {
            "choices": LANGUAGES,
            "default": DEFAULT_SETTINGS.language,
            "help": "of reports and charts",
        },
        "--experiment": {"type": int, "help": "analyze only this experiment_id"},
        "--name": {
            "help": "the single experiment's name; by default taken from its file name"
        },
        "--partner": {"help": "the single experiment's partner; likewise"},
        "--every": {
            "type": int,
            "metavar": "SECONDS",
            "help": "keep running, and look for input at this interval",
        },
        "--files-per-batch": {
            "type": int,
            "metavar": "N",
            "help": "work a backlog off in batches of this size",
        },
        "--tables": {
            "help": "for sessions: the folder with the table experiment_catalog"
        },
    }
    path_args = ["input", "output"]
    label_args = ["--name", "--partner"]
    analysis_args = ["--alpha", "--confidence", "--narrator", "--language"]
    commands = {
        "file": (_file, *path_args, *analysis_args, *label_args),
        "folder": (_folder, *path_args, *analysis_args),
        "watch": (_watch, *path_args, *analysis_args, "--every"),
        "tables": (_tables, *path_args, *analysis_args, "--experiment", *label_args),
        "request": (
            _request,
            *path_args,
            "folder_id",
            "path",
            *analysis_args,
            *label_args,
        ),
        "ingest": (_ingest, *path_args),
        "merge": (_merge, *path_args),
        "register": (_register, *path_args),
        "stream": (
            _stream,
            "stream",
            *path_args,
            "--alpha",
            "--every",
            "--files-per-batch",
            "--tables",
        ),
        "run": (_run, "query", *path_args),
        "list": (_list,),
    }
    parser = argparse.ArgumentParser(
        prog="variantry", description="Analyze controlled experiments on Spark."
    )
    parser.set_defaults(
        confidence=DEFAULT_SETTINGS.confidence_level,
        narrator=None,
        language=DEFAULT_SETTINGS.language,
    )
    subparsers = parser.add_subparsers(required=True)
    for name, (action, *arg_names) in commands.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **arg_specs[arg_name])
    return parser
