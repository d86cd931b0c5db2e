"""Report components for experiments in the warehouse feed."""

from pyspark.sql import DataFrame, SparkSession

from variantry.operators.analysis import Analysis
from variantry.operators.metrics import compute_business_metrics
from variantry.operators.reporting import figures
from variantry.operators.statistics.inference import Inference
from variantry.queries.common import observations, load_revenue_samples
from variantry.queries.variants import VARIANT_METRICS_SQL
from variantry.settings import AnalysisSettings, ModelFactory

_REPORT_METRICS = (
    "total_buyers",
    "total_sales",
    "total_commission",
    "total_cashback",
    "total_net_revenue",
    "avg_daily_buyers",
    "avg_daily_sales",
    "avg_daily_net_revenue",
    "sales_per_buyer",
    "net_revenue_per_buyer",
    "commission_rate",
    "cashback_rate",
    "net_margin",
    "experiment_days",
)
_CHART_METRICS = ("total_net_revenue", "total_sales", "total_cashback", "total_buyers")
_METRIC_LINES_SQL = ", ".join(
    f"({line_no}, '{name}', {name}::DOUBLE)"
    for line_no, name in enumerate(_REPORT_METRICS, 1)
)

METRIC_CELLS_SQL = rf"""
    SELECT experiment_id, user_group, line_no::BIGINT AS line_no, metric, regexp_replace(
        CASE WHEN metric = 'total_buyers' THEN format('{{:,}}', figure::BIGINT)
             WHEN metric = 'avg_daily_buyers' THEN format('{{:,.1f}}', figure)
             WHEN metric = 'experiment_days' THEN figure::BIGINT::VARCHAR
             WHEN metric IN ('commission_rate', 'cashback_rate', 'net_margin') THEN format('{{:.2f}}%', figure * 100)
             ELSE format('R$ {{:,.2f}}', figure)
        END, '-([0.]+%?)$', '\1') AS cell
    FROM ({VARIANT_METRICS_SQL}), LATERAL (VALUES {_METRIC_LINES_SQL}) AS lines(line_no, metric, figure)"""


def report_metric_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Format each variant's fourteen metrics as strings for the report's metrics table.

    Returns one row per variant and metric. Formatting is locale-independent, for example 'R$ 1,234.50', '7.25%'
    or '1,305'.
    """
    return figures.build_metric_cells(
        compute_business_metrics(observations(spark, tables_dir))
    )


CHART_BARS_SQL = f"""
    SELECT experiment_id, chart, user_group,
           dense_rank() OVER (PARTITION BY experiment_id ORDER BY user_group) AS bar_no, amount,
           IF(chart = 'total_buyers', '', 'R$ ') || format('{{:,}}', amount::BIGINT) AS bar_label
    FROM ({VARIANT_METRICS_SQL}),
         LATERAL (VALUES {", ".join(f"('{name}', {name}::DOUBLE)" for name in _CHART_METRICS)}) AS bars(chart, amount)"""


def chart_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the data for the four bar charts that compare variants: net revenue, sales, cashback and buyers.

    Returns one row per variant and chart, with the bar's position (ordered by variant name), ``amount`` and label.
    """
    return figures.build_chart_bars(
        compute_business_metrics(observations(spark, tables_dir))
    )


def report_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Format each experiment's statistical findings as ordered report lines with values and descriptions.

    Lines are ordered by ``kind``: 'normality' (one per variant), then 'primary' or 'omnibus' (the headline test),
    then 'pair'. ``verdict`` indicates whether the sample is normal or the difference is significant.
    """
    return figures.build_finding_lines(
        Inference(load_revenue_samples(spark, tables_dir))
    )


def template_narratives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generate each decision's justification and executive summary from templates, without a language model.

    Returns one row per experiment with a decision, including the values cited in the text. Undefined values are
    rendered as 'n/a'.
    """
    return Analysis(observations(spark, tables_dir), every_pair=False).results.select(
        "experiment_id",
        "winning_variant",
        "recommendation",
        "winner_net_revenue",
        "winner_buyers",
        "winner_margin",
        "test_method",
        "headline_p",
        "justification",
        "narrative",
    )


def model_narratives(
    spark: SparkSession, tables_dir: str, narrator: ModelFactory | None = None
) -> DataFrame:
    """Build each experiment's prompt and generate its narrative with ``narrator``, falling back to the template.

    The prompt includes the decision, metrics table, findings and risks, so the model does not need to compute
    anything. ``narrative_source`` is 'model' or 'template', and ``model_error`` gives the reason if model
    generation failed.
    """
    analysis = Analysis(
        observations(spark, tables_dir), AnalysisSettings(narrator=narrator)
    )
    return analysis.with_prompts(analysis.results).select(
        "experiment_id",
        "recommendation",
        "winning_variant",
        "prompt",
        "narrative",
        "narrative_source",
        "model_error",
    )
