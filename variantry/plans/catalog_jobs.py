"""Jobs for catalog experiments whose raw rows are already in a table.

Each job adds one load to its ``output_dir`` (see :mod:`variantry.sources.store`) and returns a stored table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from variantry.functions import names
from variantry.functions.text import fill
from variantry.operators import preparation, validation
from variantry.operators.catalog import rows_of
from variantry.operators.reporting import charts, figures, markdown
from variantry.operators.reporting.documents import (
    DOCUMENT_SCHEMA,
    document,
    build_nested_results,
)
from variantry.plans import publishing
from variantry.plans.validated import ValidatedAnalysis
from variantry.scaling.concurrency import run_concurrently
from variantry.scaling.hot_keys import SkewAwareLookup, join_lookup
from variantry.scaling.scratch import materialize
from variantry.settings import DEFAULT_SETTINGS, AnalysisSettings
from variantry.sources.experiment_log import (
    LOG_COLUMNS,
    LOG_TABLE,
    append_to_log,
    build_log_rows,
    format_log_time,
    read_log,
)
from variantry.sources.store import Store
from variantry.sources.task_files import write_files


def analyze_catalog(
    catalog: DataFrame,
    rows: DataFrame,
    output_dir: str,
    settings: AnalysisSettings = DEFAULT_SETTINGS,
    run_time: str | None = None,
) -> DataFrame:
    """Validate, analyze, report and log every catalog entry, and return one outcome per entry.

    An invalid experiment is recorded with its findings and the status 'invalid', and does not block the others.
    """
    store = Store(catalog.sparkSession, output_dir)
    entries = publishing.to_entries(catalog)
    with store.new_load() as load:
        analysis = ValidatedAnalysis(entries, rows, settings)
        outcomes, _ = run_concurrently(
            store.spark,
            lambda: load.write("outcomes", analysis.outcomes(entries)),
            lambda: load.write("findings", analysis.findings()),
        )
        publishing.publish(
            store, load, analysis, outcomes, outcomes.select(entries.columns), run_time
        )
    return outcomes


def analyze_entry(
    catalog: DataFrame,
    rows: DataFrame,
    output_dir: str,
    experiment_id: int,
    experiment_name: str | None = None,
    partner: str | None = None,
    settings: AnalysisSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run :func:`analyze_catalog` for one experiment. Name and partner default to values derived from its file."""
    id_filter = F.col("experiment_id") == experiment_id
    labels = {
        "experiment_name": F.lit(experiment_name or ""),
        "partner": F.lit(partner or ""),
    }
    return analyze_catalog(
        catalog.filter(id_filter).withColumns(labels),
        rows.filter(id_filter),
        output_dir,
        settings,
    )


def prepare_rows(rows: DataFrame, output_dir: str) -> DataFrame:
    """Write and return the typed rows of valid experiments, and write the findings of rejected ones."""
    with Store(rows.sparkSession, output_dir).new_load() as load:
        check_results = materialize(
            validation.check_experiments(validation.with_cell_errors(rows)), "checked"
        )
        valid_ids = SkewAwareLookup(
            validation.get_valid_experiments(check_results), ["experiment_id"]
        )
        typed_rows = preparation.cast_columns(
            valid_ids.rows_of(
                rows.drop("received_at"), check_results, spread_by="row_id"
            )
        )
        prepared_rows, _ = load.write_all(
            {
                "prepared_rows": preparation.with_row_ratios(typed_rows),
                "refused_experiments": check_results.select(
                    "experiment_id", F.inline("errors")
                ),
            }
        )
    return prepared_rows


def publish_catalog_reports(
    catalog: DataFrame,
    rows: DataFrame,
    output_dir: str,
    settings: AnalysisSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write and return the reports of valid catalog entries, keeping the latest entry per report path."""
    store = Store(catalog.sparkSession, output_dir)
    entries = publishing.to_entries(catalog)
    with store.new_load() as load:
        analysis = ValidatedAnalysis(entries, rows, settings)
        reports = load.write(
            "published_reports",
            publishing.write_latest_reports(store, analysis, entries),
        )
    return reports


def publish_packages(
    catalog: DataFrame,
    rows: DataFrame,
    output_dir: str,
    settings: AnalysisSettings = DEFAULT_SETTINGS,
    run_time: str | None = None,
) -> DataFrame:
    """Like :func:`publish_catalog_reports`, but also write each result document as a ``<name>_result.json`` sidecar."""
    store = Store(catalog.sparkSession, output_dir)
    entries = publishing.to_entries(catalog)
    with store.new_load() as load:
        analysis = ValidatedAnalysis(entries, rows, settings)
        reports = publishing.write_latest_reports(store, analysis, entries).drop(
            "recommendation"
        )
        chart_files = F.transform(
            markdown.chart_file_names(),
            lambda name: fill(f"{names.PLOTS_FOLDER}/%s", name),
        )
        packages = load.write(
            "published_packages",
            reports.join(build_nested_results(analysis), "experiment_id").select(
                "folder",
                "folder_id",
                "report_file",
                "experiment_id",
                "recommendation",
                chart_files.alias("chart_files"),
                F.expr(
                    "IF(n_variants = 2, 1L, nvl(array_size(pairwise), 0)) AS n_intervals"
                ),
                "markdown",
                document(format_log_time(run_time)).alias("result_json"),
            ),
        )
        file_columns = {
            "name": names.sidecar_file_name("report_file", "_result.json"),
            "content": F.col("result_json"),
        }
        write_files(
            packages.withColumns(file_columns), publishing.reports_folder(store)
        )
    return packages.drop("folder")


def publish_catalog_charts(
    catalog: DataFrame, rows: DataFrame, output_dir: str
) -> DataFrame:
    """Write and return the charts of the latest valid entry per report path, in ``plots/`` next to the report."""
    store = Store(catalog.sparkSession, output_dir)
    entries = publishing.to_entries(catalog)
    with store.new_load() as load:
        analysis = ValidatedAnalysis(entries, rows)
        latest = publishing.deduplicate_report_entries(
            analysis.inference.in_scope(entries)
        )
        # Force a sort-merge join: Spark estimates each image as a short string and would otherwise broadcast them all.
        rendered = latest.join(
            charts.draw_charts(figures.build_chart_bars(analysis.metrics)).hint(
                "merge"
            ),
            "experiment_id",
        )
        images = load.write(
            "published_charts",
            rendered.withColumn("chart_file", names.chart_file("experiment_name")),
        )
        folder_sql = f"folder || '/{names.PLOTS_FOLDER}' AS folder"
        files = images.selectExpr(folder_sql, "chart_file AS name", "svg AS content")
        write_files(files, publishing.reports_folder(store))
    return images


def log_catalog(
    catalog: DataFrame,
    rows: DataFrame,
    output_dir: str,
    earlier_log: DataFrame | None = None,
    settings: AnalysisSettings = DEFAULT_SETTINGS,
    run_time: str | None = None,
) -> DataFrame:
    """Append a log row for every valid catalog entry, and return the full log with an ``is_new`` flag.

    If the log does not exist yet, it is seeded from ``earlier_log`` when provided.
    """
    store = Store(catalog.sparkSession, output_dir)
    entries = publishing.to_entries(catalog)
    if earlier_log is not None and not store.has_table(LOG_TABLE):
        with store.new_load("import") as load:
            append_to_log(load, earlier_log)
    with store.new_load() as load:
        outcomes = ValidatedAnalysis(
            entries, rows, settings, every_pair=False
        ).outcomes(entries)
        append_to_log(load, build_log_rows(outcomes, run_time))
    return read_log(store).select(
        *LOG_COLUMNS, (F.col("load") == load.name).alias("is_new")
    )


def resume_catalog(
    catalog: DataFrame,
    rows: DataFrame,
    log: DataFrame,
    output_dir: str,
    settings: AnalysisSettings = DEFAULT_SETTINGS,
    run_time: str | None = None,
) -> DataFrame:
    """Analyze, report and log the entries whose name is not in ``log``, and return their outcomes.

    Reports are written before their log rows, so every logged entry has a report. Names already logged
    in ``output_dir`` by a previous attempt are not logged again.
    """
    store = Store(catalog.sparkSession, output_dir)
    entries = publishing.to_entries(catalog)
    with store.new_load() as load:
        pending = materialize(_filter_unlogged_entries(entries, log), "pending")
        analysis = ValidatedAnalysis(pending, rows_of(rows, pending), settings)
        outcomes = load.write("resumed_outcomes", analysis.outcomes(pending))
        publishing.write_latest_reports(store, analysis, pending)
        unlogged = (
            _filter_unlogged_entries(outcomes, read_log(store))
            if store.has_table(LOG_TABLE)
            else outcomes
        )
        append_to_log(load, build_log_rows(unlogged, run_time))
    return outcomes


def export_documents(
    catalog: DataFrame,
    rows: DataFrame,
    output_dir: str,
    settings: AnalysisSettings = DEFAULT_SETTINGS,
    run_time: str | None = None,
) -> DataFrame:
    """Write one document per valid catalog entry in JSON Lines format, and return them as ``result_json``.

    The reports and charts that the documents reference are written first.
    """
    store = Store(catalog.sparkSession, output_dir)
    entries = publishing.to_entries(catalog)
    with store.new_load() as load:
        analysis = ValidatedAnalysis(entries, rows, settings)
        publishing.write_latest_reports(store, analysis, entries)
        results = entries.join(build_nested_results(analysis), "experiment_id")
        exported = load.write(
            "exported_results",
            results.select(
                "experiment_id",
                "recommendation",
                "group_names",
                F.expr("nvl(array_size(pairwise), 0L) AS n_pairwise"),
                document(format_log_time(run_time)).alias("result_json"),
            ),
        )
        exported.select("result_json").write.text(load.path("documents"))
    return exported


def read_documents(store: Store) -> DataFrame:
    """Read the exported documents as nested, typed rows."""
    return store.read(
        "documents", store.spark.read.format("json").schema(DOCUMENT_SCHEMA)
    )


def _filter_unlogged_entries(entries: DataFrame, log: DataFrame) -> DataFrame:
    return join_lookup(
        entries, log.select("experiment_name").distinct(), ["experiment_name"], "anti"
    )
