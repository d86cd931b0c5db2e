"""Render experiment reports as Markdown."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from variantry.functions import names
from variantry.functions.numbers import percent_text
from variantry.functions.text import fill
from variantry.operators.reporting import figures, wording
from variantry.operators.reporting.narratives import risk_texts
from variantry.operators.reporting.wording import Translator
from variantry.operators.statistics.inference import Inference

_BAR_WIDTH = 30


def collect_variants(metrics: DataFrame) -> DataFrame:
    """Aggregate each experiment's metrics into a ``variants`` array sorted by variant name.

    Each element includes the variant's ``caption``, table ``cells``, ``amounts`` and ``bar_labels``.
    """
    variant = F.struct(
        "user_group",
        F.regexp_replace(F.translate("user_group", "\r\n", "  "), r"\|", r"\\|").alias(
            "caption"
        ),
        figures.format_metrics(figures.METRIC_LINES).alias("cells"),
        figures.format_metrics(figures.CHARTS).alias("bar_labels"),
        F.array(*(metric for metric, _, _ in figures.CHARTS)).alias("amounts"),
    )
    return (
        metrics.select("experiment_id", variant.alias("variant"))
        .groupBy("experiment_id")
        .agg(F.sort_array(F.collect_list("variant")).alias("variants"))
    )


def with_sections(
    results: DataFrame, metrics: DataFrame, inference: Inference
) -> DataFrame:
    """Add the Markdown columns ``metrics_table``, ``findings``, ``risks`` and ``chart_tables`` to ``results``."""
    translator = Translator(inference.settings.language)
    findings = (
        figures.build_finding_lines(inference)
        .groupBy("experiment_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(line_no, line_text))).line_text AS lines"
            )
        )
    )
    return (
        results.join(collect_variants(metrics), "experiment_id")
        .join(findings, "experiment_id")
        .select(
            *results.columns,
            _render_metrics_table(translator).alias("metrics_table"),
            _render_bullet_list(F.col("lines")).alias("findings"),
            F.when(
                F.size("risk_codes") > 0, _render_bullet_list(risk_texts(translator))
            )
            .otherwise(translator("None identified."))
            .alias("risks"),
            F.array(
                *(
                    _render_chart_table(index, translator)
                    for index in range(len(figures.CHARTS))
                )
            ).alias("chart_tables"),
        )
    )


def render_report(translator: Translator) -> Column:
    """Render the full report. Requires the columns from :func:`with_sections` and the experiment's entry labels."""

    def render_fields(**fields: Column | str) -> Column:
        return fill(
            "\n".join(f"- **{translator(label)}:** %s" for label in fields),
            *fields.values(),
        )

    overview = render_fields(
        Partner="partner",
        Period=translator.fill("%s days", "period_days"),
        Variants="n_variants",
    )
    decision = render_fields(
        Winner="winning_variant",
        Recommendation=translator.label("recommendation", wording.RECOMMENDATIONS),
        Confidence=percent_text("confidence", 1),
    )
    links = F.transform(
        chart_file_names(),
        lambda file_name: names.encode_link_target(names.stored_name(file_name)),
    )
    titles = F.lit(chart_titles(translator))
    charts = F.transform(
        links,
        lambda link, i: fill(
            f"![%s]({names.PLOTS_FOLDER}/%s)\n\n%s",
            titles[i],
            link,
            F.col("chart_tables")[i],
        ),
    )
    sections = {
        "Summary": F.concat_ws("\n", overview, decision),
        "Justification": "justification",
        "Business metrics": "metrics_table",
        "Statistical findings on net revenue": "findings",
        "Final recommendation": decision,
        "Risks": "risks",
        "Charts": F.array_join(charts, "\n\n"),
        "Narrative": "narrative",
    }
    template = f"# {translator('Experiment report')}: %s\n" + "".join(
        f"\n## {translator(title)}\n\n%s\n" for title in sections
    )
    return fill(template, "experiment_name", *sections.values())


def chart_titles(translator: Translator) -> list[str]:
    """Return the translated chart titles."""
    return [
        translator("%s by variant") % translator(caption)
        for _, caption, _ in figures.CHARTS
    ]


def chart_file_names() -> Column:
    """Return an array of chart image file names derived from ``report_file``."""
    return F.array(
        *(
            names.sidecar_file_name("report_file", f"_{metric}.png")
            for metric, _, _ in figures.CHARTS
        )
    )


def _render_bullet_list(items: Column) -> Column:
    return F.concat(F.lit("- "), F.array_join(items, "\n- "))


def _render_metrics_table(translator: Translator) -> Column:
    """Render a table with one column per variant and one row per metric."""

    def build_row_sql(caption: str, cell_sql: str) -> str:
        return f"'| {caption} | ' || array_join(transform(variants, v -> {cell_sql}), ' | ', 'n/a') || ' |'"

    body = (
        build_row_sql(translator(caption), f"v.cells[{i}]")
        for i, (_, caption, _) in enumerate(figures.METRIC_LINES)
    )
    header = build_row_sql(translator("Metric"), "v.caption"), build_row_sql(
        "---", "'---:'"
    )
    return F.expr(rf"concat_ws('\n', {', '.join([*header, *body])})")


def _render_chart_table(chart_index: int, translator: Translator) -> Column:
    """Render a chart's text fallback: a table of values with block-character bars, shaded when negative."""
    amount_sql = f"v.amounts[{chart_index}]"
    max_abs_sql = (
        f"array_max(transform(variants, other -> abs(other.amounts[{chart_index}])))"
    )
    length_sql = f"nvl(try_cast(round(try_divide({_BAR_WIDTH} * abs({amount_sql}), {max_abs_sql})) AS INT), 0)"
    bar_sql = f"repeat(IF({amount_sql} < 0, '░', '█'), {length_sql})"
    rows_sql = f"transform(variants, v -> concat('| ', v.caption, ' | ', v.bar_labels[{chart_index}], ' | ', {bar_sql}, ' |'))"
    header = f"| {translator('Variant')} | {translator(figures.CHARTS[chart_index][1])} | |\n| --- | ---: | --- |"
    return F.concat_ws("\n", F.lit(header), F.expr(rows_sql))
