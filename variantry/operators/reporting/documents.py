"""Serialize an experiment's full results as one nested JSON document."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from variantry.functions import names
from variantry.operators.analysis import Analysis
from variantry.operators.metrics import METRICS
from variantry.operators.reporting import wording
from variantry.operators.reporting.narratives import risk_texts

_COUNT_METRICS = ("total_buyers", "experiment_days")
_METRIC_FIELDS = {
    name: "bigint" if name in _COUNT_METRICS else "double" for name in METRICS
}
_NORMALITY_FIELDS = {
    "n_values": "bigint",
    "statistic": "double",
    "p_value": "double",
    "is_normal": "boolean",
    "note": "string",
    "large_sample": "boolean",
}
_TEST_FIELDS = {
    "test_method": "string",
    "statistic": "double",
    "p_value": "double",
    "significant": "boolean",
}
_OMNIBUS_FIELDS = {"n_variants": "bigint", **_TEST_FIELDS}
_PRIMARY_FIELDS = {
    "group_a": "string",
    "group_b": "string",
    **_TEST_FIELDS,
    "mean_difference": "double",
    "ci_lower": "double",
    "ci_upper": "double",
    "confidence_level": "double",
    "effect_d": "double",
    "magnitude": "string",
}
_PAIR_FIELDS = {**_PRIMARY_FIELDS, "adjusted_alpha": "double"}


def _struct_type(fields: dict[str, str]) -> str:
    return f"struct<{', '.join(f'{name}: {data_type}' for name, data_type in fields.items())}>"


# DDL schema for reading the JSON documents back with their nested structure and types.
DOCUMENT_SCHEMA = f"""
    status string, experiment_name string, partner string, period string, n_variants bigint,
    statistical_significance boolean, recommendation string, winning_variant string, confidence double,
    justification string, risks array<string>, metrics map<string, {_struct_type(_METRIC_FIELDS)}>,
    statistics struct<
        n_groups: bigint, group_names: array<string>, target_metric: string,
        normality: map<string, {_struct_type(_NORMALITY_FIELDS)}>,
        primary_test: {_struct_type(_PRIMARY_FIELDS)},
        omnibus_test: {_struct_type(_OMNIBUS_FIELDS)},
        pairwise: array<{_struct_type(_PAIR_FIELDS)}>>,
    narrative string, timestamp string, output_files struct<report: string, plots_dir: string>"""


def document(timestamp: str, *leading_columns: str) -> Column:
    """Serialize a row of :func:`build_nested_results` to JSON. The row must also include its entry's labels.

    ``leading_columns`` come first in the document. Undefined numbers are written as null, and tests
    that do not apply are omitted. The paths in ``output_files`` are relative to the output folder.
    """
    leading_fields = [
        *leading_columns,
        F.lit("success").alias("status"),
        "experiment_name",
        "partner",
        F.format_string(wording.PERIOD_FORMAT, "period_days").alias("period"),
        "n_variants",
        F.col("significant").alias("statistical_significance"),
        "recommendation",
        "winning_variant",
        "confidence",
        "justification",
        "risks",
        "metrics",
    ]
    folder = names.stored_path(F.concat(F.lit(f"{names.REPORTS_FOLDER}/"), "folder"))
    files = {
        "report": names.stored_name(F.col("report_file")),
        "plots_dir": F.lit(names.PLOTS_FOLDER),
    }
    trailing_fields = [
        "narrative",
        F.lit(timestamp).alias("timestamp"),
        F.struct(
            *(F.concat_ws("/", folder, name).alias(key) for key, name in files.items())
        ).alias("output_files"),
    ]

    def serialize_with_tests(test_columns: str) -> Column:
        common_columns = "n_variants AS n_groups, group_names, 'net_revenue' AS target_metric, normality"
        statistics = F.expr(f"struct({common_columns}, {test_columns}) AS statistics")
        return F.to_json(
            F.struct(*leading_fields, statistics, *trailing_fields),
            {"ignoreNullFields": "false"},
        )

    return (
        F.when(F.col("n_variants") == 2, serialize_with_tests("primary_test"))
        .when(F.col("significant"), serialize_with_tests("omnibus_test, pairwise"))
        .otherwise(serialize_with_tests("omnibus_test"))
    )


def build_nested_results(analysis: Analysis) -> DataFrame:
    """Return one result row per experiment, with its per-variant and pairwise results as nested columns."""
    inference = analysis.inference
    level_column = {"confidence_level": F.lit(analysis.settings.confidence_level)}

    def map_by_variant(fields: dict[str, str], name: str) -> Column:
        entries_sql = f"collect_list(struct(user_group, struct({', '.join(fields)})))"
        return F.expr(f"map_from_entries(sort_array({entries_sql})) AS {name}")

    variants = analysis.metrics.join(
        inference.normality_tests(), ["experiment_id", "user_group"]
    )
    variant_maps = variants.groupBy("experiment_id").agg(
        map_by_variant(_METRIC_FIELDS, "metrics"),
        map_by_variant(_NORMALITY_FIELDS, "normality"),
    )
    headline_tests = (
        inference.headline_tests()
        .withColumns(level_column)
        .select(
            "experiment_id",
            F.struct(*_PRIMARY_FIELDS).alias("primary_test"),
            F.struct(*_OMNIBUS_FIELDS).alias("omnibus_test"),
        )
    )
    pairwise_tests = (
        inference.bonferroni_pairs()
        .withColumns(level_column)
        .groupBy("experiment_id")
        .agg(F.sort_array(F.collect_list(F.struct(*_PAIR_FIELDS))).alias("pairwise"))
    )
    return (
        analysis.results.withColumn("risks", risk_texts(analysis.say))
        .join(variant_maps, "experiment_id")
        .join(headline_tests, "experiment_id")
        .join(pairwise_tests, "experiment_id", "left")
    )
