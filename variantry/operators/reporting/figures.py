"""Report data as long-format tables: metric cells, chart bars and statistical findings."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from variantry.functions.numbers import (
    grouped_text,
    money_text,
    percent_text,
    plain_text,
)
from variantry.functions.text import fill
from variantry.operators.reporting import wording
from variantry.operators.reporting.wording import Translator
from variantry.operators.statistics.inference import Inference
from variantry.operators.statistics.samples import variant_number

# Metrics table rows in display order: (metric, caption, formatter).
METRIC_LINES = (
    ("total_buyers", "Buyers", partial(grouped_text, digits=0)),
    ("total_sales", "Sales", money_text),
    ("total_commission", "Commission", money_text),
    ("total_cashback", "Cashback", money_text),
    ("total_net_revenue", "Net revenue", money_text),
    ("avg_daily_buyers", "Buyers per day", partial(grouped_text, digits=1)),
    ("avg_daily_sales", "Sales per day", money_text),
    ("avg_daily_net_revenue", "Net revenue per day", money_text),
    ("sales_per_buyer", "Sales per buyer", money_text),
    ("net_revenue_per_buyer", "Net revenue per buyer", money_text),
    ("commission_rate", "Commission rate", percent_text),
    ("cashback_rate", "Cashback rate", percent_text),
    ("net_margin", "Net margin", percent_text),
    ("experiment_days", "Days", partial(plain_text, digits=0)),
)

# Bar charts in display order: (metric, caption, bar label formatter).
CHARTS = (
    ("total_net_revenue", "Net revenue", partial(money_text, digits=0)),
    ("total_sales", "Sales", partial(money_text, digits=0)),
    ("total_cashback", "Cashback", partial(money_text, digits=0)),
    ("total_buyers", "Buyers", partial(grouped_text, digits=0)),
)


def format_metrics(metric_specs: tuple) -> Column:
    """Return an array of a variant's formatted metrics, as specified by ``METRIC_LINES`` or ``CHARTS``."""
    return F.array(*(formatter(metric) for metric, _, formatter in metric_specs))


def build_metric_cells(metrics: DataFrame) -> DataFrame:
    """Return the formatted cells of the metrics table, one row per variant and metric."""
    metric_names_sql = ", ".join(f"'{metric}'" for metric, _, _ in METRIC_LINES)
    cells = metrics.select(
        "experiment_id",
        "user_group",
        F.posexplode(format_metrics(METRIC_LINES)).alias("line", "cell"),
    )
    return cells.selectExpr(
        "experiment_id",
        "user_group",
        "line + 1L AS line_no",
        f"array({metric_names_sql})[line] AS metric",
        "cell",
    )


def build_chart_bars(metrics: DataFrame) -> DataFrame:
    """Return one row per chart and variant, with the bar's position, value and label."""
    bar_structs_sql = ", ".join(
        f"struct('{metric}' AS chart, double({metric}) AS amount)"
        for metric, _, _ in CHARTS
    )
    numbered = metrics.withColumns(
        {"bar_no": variant_number(), "bars": F.expr(f"array({bar_structs_sql})")}
    )
    labelled = numbered.select(
        "*", F.posexplode(format_metrics(CHARTS)).alias("i", "bar_label")
    )
    return labelled.selectExpr(
        "experiment_id",
        "bars[i].chart AS chart",
        "user_group",
        "bar_no",
        "bars[i].amount AS amount",
        "bar_label",
    )


def build_finding_lines(inference: Inference) -> DataFrame:
    """Return each tested experiment's findings, numbered in report order: normality, headline, then pairwise tests."""
    translator = Translator(inference.settings.language)
    lines = (
        _normality_lines(inference, translator)
        .unionByName(
            _overall_test_lines(inference, translator), allowMissingColumns=True
        )
        .unionByName(_pair_lines(inference, translator), allowMissingColumns=True)
    )
    return lines.selectExpr(
        "experiment_id",
        "bigint(row_number() OVER (PARTITION BY experiment_id ORDER BY section, group_a, group_b)) AS line_no",
        "kind",
        "group_a",
        "group_b",
        "test_method",
        "p_value",
        "verdict",
        "effect_d",
        "line_text",
    )


def _normality_lines(inference: Inference, translator: Translator) -> DataFrame:
    outcome = F.when(
        F.col("note").isNull(),
        fill(
            "p = %s, %s",
            plain_text("p_value", 6),
            translator.either("is_normal", "normal", "not normal"),
        ),
    ).otherwise(
        translator.fill(
            "not run because %s, taken as not normal",
            translator.label("note", wording.NORMALITY_NOTES),
        )
    )
    tests = inference.normality_tests().join(
        inference.experiments, "experiment_id", "semi"
    )
    return tests.withColumn(
        "line_text",
        translator.fill("Shapiro-Wilk test of %s: %s.", "user_group", outcome),
    ).selectExpr(
        "experiment_id",
        "1 AS section",
        "'normality' AS kind",
        "user_group AS group_a",
        "'shapiro_wilk' AS test_method",
        "p_value",
        "is_normal AS verdict",
        "line_text",
    )


def _overall_test_lines(inference: Inference, translator: Translator) -> DataFrame:
    primary_text = translator.fill(
        "%s vs %s: %s. Mean difference %s, %s interval [%s, %s]. %s.",
        "group_a",
        "group_b",
        _format_test_result(translator),
        plain_text("mean_difference", 2),
        F.lit(f"{100 * inference.settings.confidence_level:g}%"),
        plain_text("ci_lower", 2),
        plain_text("ci_upper", 2),
        _format_effect_size(translator),
    )
    text = F.when(F.col("n_variants") == 2, primary_text).otherwise(
        translator.fill("All variants: %s.", _format_test_result(translator))
    )
    return _test_lines(
        inference.headline_tests(), 2, "IF(n_variants = 2, 'primary', 'omnibus')", text
    )


def _pair_lines(inference: Inference, translator: Translator) -> DataFrame:
    text = translator.fill(
        "%s vs %s: %s at the Bonferroni level %s. %s.",
        "group_a",
        "group_b",
        _format_test_result(translator),
        plain_text("adjusted_alpha", 4),
        _format_effect_size(translator),
    )
    return _test_lines(inference.bonferroni_pairs(), 3, "'pair'", text)


def _test_lines(
    tests: DataFrame, section: int, kind_sql: str, text: Column
) -> DataFrame:
    return tests.withColumn("line_text", text).selectExpr(
        "experiment_id",
        f"{section} AS section",
        f"{kind_sql} AS kind",
        "group_a",
        "group_b",
        "test_method",
        "p_value",
        "significant AS verdict",
        "effect_d",
        "line_text",
    )


def _format_test_result(translator: Translator) -> Column:
    return translator.fill(
        "%s, statistic %s, p = %s, %s",
        translator.label("test_method", wording.TEST_METHODS),
        plain_text("statistic", 6),
        plain_text("p_value", 6),
        translator.either("significant", "significant", "not significant"),
    )


def _format_effect_size(translator: Translator) -> Column:
    return translator.fill(
        "Cohen's d = %s (%s)",
        plain_text("effect_d", 4),
        translator.label("magnitude", wording.MAGNITUDES),
    )
