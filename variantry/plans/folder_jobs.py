"""Jobs that read CSV files from folders. Each file is one experiment."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from variantry.operators import catalog, ingestion
from variantry.operators.reporting.documents import document, build_nested_results
from variantry.plans import publishing
from variantry.plans.validated import ValidatedAnalysis
from variantry.scaling.concurrency import run_concurrently
from variantry.scaling.scratch import materialize
from variantry.settings import DEFAULT_SETTINGS, AnalysisSettings
from variantry.sources import hadoop_paths
from variantry.sources.csv_folders import list_deliveries, read_deliveries
from variantry.sources.experiment_log import format_log_time
from variantry.sources.store import Load, Store


class DeliveryAnalysis(ValidatedAnalysis):
    """Analysis of parsed, materialized files. Each file's ``file_id`` is used as its ``experiment_id``."""

    def __init__(
        self, parsed: DataFrame, settings: AnalysisSettings = DEFAULT_SETTINGS
    ) -> None:
        files = ingestion.get_file_statuses(parsed).withColumnRenamed(
            "status", "file_status"
        )
        self.entries = catalog.with_labels(files).selectExpr(
            "*", "file_id AS experiment_id", "modified_at AS added_at"
        )
        rows = ingestion.canonical_rows(parsed).withColumnRenamed(
            "file_id", "experiment_id"
        )
        super().__init__(
            self.entries.filter("file_status = 'ok'"), rows.drop("extras"), settings
        )

    def record(self, load: Load) -> DataFrame:
        """Write the file outcomes, the findings, and the rejected files with their reasons; return the outcomes."""
        status = F.expr("IF(file_status = 'ok', status, file_status)")
        outcomes, _ = run_concurrently(
            load.spark,
            lambda: load.write(
                "file_outcomes",
                self.outcomes(self.entries).withColumn("status", status),
            ),
            lambda: load.write_all(
                {"findings": self.findings(), "refused_files": self.refused_files()}
            ),
        )
        return outcomes

    def refused_files(self) -> DataFrame:
        """Return the rejected files with their ``status``, ``problem``, missing columns and ``errors``."""
        check_results = self.entries.join(self.checked, "experiment_id", "left")
        return check_results.filter(
            "file_status != 'ok' OR size(errors) > 0"
        ).selectExpr(
            "file_id",
            "folder_id",
            "file_name",
            "path",
            "IF(file_status = 'ok', 'invalid', file_status) AS status",
            "problem",
            "absent_columns",
            "errors",
        )


def parse_and_materialize(deliveries: DataFrame) -> DataFrame:
    """Parse the listed files and materialize the result so that all downstream steps read the same snapshot."""
    return materialize(read_deliveries(deliveries), "parsed")


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the most recently modified delivery per folder and file name, breaking ties by highest ``file_id``."""
    latest = F.max_by(F.struct(*deliveries.columns), F.struct("modified_at", "file_id"))
    return (
        deliveries.groupBy(*ingestion.DELIVERY_KEY)
        .agg(latest.alias("newest"))
        .select("newest.*")
    )


def analyze_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    significance_level: float = DEFAULT_SETTINGS.significance_level,
    confidence_level: float = DEFAULT_SETTINGS.confidence_level,
    run_time: str | None = None,
    **extra_settings: object,
) -> DataFrame:
    """Read, analyze, report and log the latest version of every file under ``input_dir``.

    Returns one outcome per file. A rejected file has the reason in its ``status`` and does not affect the others.
    ``significance_level``, ``confidence_level`` and any ``extra_settings`` are passed to :class:`AnalysisSettings`.
    """
    settings = AnalysisSettings(significance_level, confidence_level, **extra_settings)
    store = Store(spark, output_dir)
    with store.new_load() as load:
        analysis = DeliveryAnalysis(
            parse_and_materialize(
                get_latest_deliveries(list_deliveries(spark, input_dir))
            ),
            settings,
        )
        return _publish(analysis, store, load, run_time)


def analyze_file(
    spark: SparkSession,
    path: str,
    output_dir: str,
    experiment_name: str | None = None,
    partner: str | None = None,
    settings: AnalysisSettings = DEFAULT_SETTINGS,
) -> dict:
    """Analyze, report and log one file of any size, and return its result document.

    Name and partner default to values derived from the file name. If the file cannot be analyzed, the document
    contains only a ``status`` other than 'success' and the ``reasons``.
    """
    if not hadoop_paths.exists(spark, path):
        return {"status": "not_found", "reasons": []}
    if not hadoop_paths.is_file(spark, path):
        return {"status": "unsupported_format", "reasons": ["is_a_folder"]}

    labels = {
        "experiment_name": F.lit(experiment_name or ""),
        "partner": F.lit(partner or ""),
    }
    store = Store(spark, output_dir)
    run_time = format_log_time()
    with store.new_load() as load:
        analysis = DeliveryAnalysis(
            parse_and_materialize(list_deliveries(spark, path)).withColumns(labels),
            settings,
        )
        outcome = _publish(analysis, store, load, run_time).first()
        if outcome.status == "analyzed":
            result = analysis.entries.join(
                build_nested_results(analysis), "experiment_id"
            )
            return json.loads(result.select(document(run_time)).first()[0])
        if outcome.status == "invalid":
            return {
                "status": outcome.status,
                "reasons": analysis.checked.select("errors.check_code").first()[0],
            }
        return {
            "status": outcome.status,
            "reasons": [outcome.problem] if outcome.problem else outcome.absent_columns,
        }


def ingest_folder(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write and return the canonical text rows of all usable files; quarantine the others with their status."""
    with Store(spark, output_dir).new_load() as load:
        parsed = parse_and_materialize(list_deliveries(spark, input_dir))
        rows, _ = load.write_all(
            {
                "canonical_rows": ingestion.canonical_rows(parsed),
                "quarantined_files": ingestion.get_file_statuses(parsed).filter(
                    "status != 'ok'"
                ),
            }
        )
    return rows


def _publish(
    analysis: DeliveryAnalysis, store: Store, load: Load, run_time: str | None
) -> DataFrame:
    outcomes = analysis.record(load)
    publishing.publish(
        store,
        load,
        analysis,
        outcomes,
        outcomes.select(analysis.entries.columns),
        run_time,
    )
    return outcomes
