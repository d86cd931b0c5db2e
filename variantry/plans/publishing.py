"""Write analysis results to an output folder.

Experiments are passed in as *entries*: rows with an ``experiment_id``, the labels from ``catalog.with_labels``,
the report's target ``folder`` under ``reports/``, and an ``added_at`` timestamp.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from variantry.functions import names
from variantry.operators import catalog
from variantry.operators.analysis import Analysis
from variantry.operators.reporting import figures, markdown
from variantry.operators.reporting.images import bar_chart_spec, draw_bar_chart
from variantry.scaling.concurrency import run_concurrently
from variantry.scaling.hot_keys import join_lookup, task_count
from variantry.scaling.scratch import materialize
from variantry.sources.experiment_log import append_to_log, build_log_rows
from variantry.sources.store import Load, Store
from variantry.sources.task_files import write_files

REPORT_KEY = ("folder", "report_file")


def to_entries(files: DataFrame) -> DataFrame:
    """Build entries from rows with a ``folder_id`` and a ``file_name``, such as catalog rows."""
    return catalog.with_labels(files).withColumn(
        "folder", F.concat(F.lit("folder_id="), "folder_id")
    )


def deduplicate_report_entries(
    entries: DataFrame, tie_break: str = "experiment_id"
) -> DataFrame:
    """Keep the most recently added entry per report path; ``n_replaced`` counts the dropped duplicates."""
    entry = F.struct(*entries.drop(*REPORT_KEY).columns)
    latest = entries.groupBy(*REPORT_KEY).agg(
        F.max_by(entry, F.struct("added_at", tie_break)).alias("entry"),
        (F.count("*") - 1).alias("n_replaced"),
    )
    return latest.select(*REPORT_KEY, "entry.*", "n_replaced")


def write_reports(
    store: Store,
    analysis: Analysis,
    entries: DataFrame,
    many_per_experiment: bool = False,
) -> DataFrame:
    """Write the report of each analyzed entry, and return those entries with ``recommendation`` and ``markdown``.

    Each report is written to ``reports/<folder>/<report_file>``, overwriting any existing file. Its four embedded
    charts are written to ``plots/`` next to it. The charts depend only on the metrics, so they are rendered
    concurrently with the Markdown, and are written before the report.
    """

    def join_entries(experiments: DataFrame) -> DataFrame:
        join_key = ["experiment_id"]
        return (
            join_lookup(entries, experiments, join_key)
            if many_per_experiment
            else entries.join(experiments, join_key)
        )

    def render_reports() -> DataFrame:
        contents = join_entries(analysis.report_contents())
        text = markdown.render_report(analysis.say).alias("markdown")
        return materialize(
            contents.select(*entries.columns, "recommendation", text), "reports"
        )

    def write_charts() -> None:
        write_files(
            _build_chart_files(join_entries(variants), analysis),
            folder,
            spread=False,
            render=draw_bar_chart,
        )

    folder = reports_folder(store)
    variants = markdown.collect_variants(analysis.metrics)
    reports, _ = run_concurrently(store.spark, render_reports, write_charts)
    write_files(
        reports.selectExpr("folder", "report_file AS name", "markdown AS content"),
        folder,
    )
    return reports


def write_latest_reports(
    store: Store, analysis: Analysis, entries: DataFrame
) -> DataFrame:
    """Run :func:`write_reports` for the latest analyzed entry per report path. Superseded entries are not rendered."""
    return write_reports(
        store,
        analysis,
        deduplicate_report_entries(analysis.inference.in_scope(entries)),
    )


def reports_folder(store: Store) -> str:
    """Return the output folder for human-readable reports."""
    return f"{store.folder}/{names.REPORTS_FOLDER}"


def publish(
    store: Store,
    load: Load,
    analysis: Analysis,
    outcomes: DataFrame,
    entries: DataFrame,
    run_time: str | None,
) -> None:
    """Write the metric, test, decision and chart tables, the reports for ``entries``, and a log row per analysis.

    Log rows become visible only after the whole load is committed, so every logged entry has a report.
    """
    inference = analysis.inference
    run_concurrently(
        store.spark,
        lambda: write_latest_reports(store, analysis, entries),
        lambda: append_to_log(load, build_log_rows(outcomes, run_time)),
        lambda: load.write_all(
            {
                "metrics": analysis.metrics,
                "normality_tests": inference.normality_tests(),
                "headline_tests": inference.headline_tests(),
                "pair_tests": inference.bonferroni_pairs(),
                "decisions": analysis.results,
                "chart_data": figures.build_chart_bars(analysis.metrics),
            }
        ),
    )


def _build_chart_files(entries: DataFrame, analysis: Analysis) -> DataFrame:
    bars = F.expr(
        "transform(variants, v -> struct(v.caption, v.amounts, v.bar_labels)) AS bars"
    )
    # Hash the key: Spark skips a shuffle on the existing partition columns, which could leave all entries in one task.
    repartitioned = entries.select(*REPORT_KEY, bars).repartition(
        task_count(entries.sparkSession), F.xxhash64(*REPORT_KEY)
    )
    charts = repartitioned.select(
        "*", F.posexplode(markdown.chart_file_names()).alias("chart_no", "name")
    )
    chart_spec = bar_chart_spec(
        F.lit(markdown.chart_titles(analysis.say))[F.col("chart_no")],
        F.col("bars.caption"),
        F.expr("transform(bars, bar -> bar.amounts[chart_no])"),
        F.expr("transform(bars, bar -> bar.bar_labels[chart_no])"),
    )
    folder = F.concat("folder", F.lit(f"/{names.PLOTS_FOLDER}"))
    return charts.select(folder.alias("folder"), "name", chart_spec.alias("content"))
