"""Parse and validate the hosted model's raw JSON replies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from variantry.functions.text import WHITE_SPACE, strip
from variantry.operators.catalog import filter_visible_entries, with_experiment_id

_FENCE = "```"
_FENCE_LINE = rf"(?<![^\n])[{WHITE_SPACE}&&[^\n]]*+{_FENCE}[^\n]*+\n?"
_REPLY_FIELDS = "intent: variant, dataset: variant, ambiguous: variant, message: variant, end_mark: variant"
# Spark's JSON parser rejects very long numbers. No extracted field is numeric, so numbers are truncated to two digits.
_STRING_OR_DIGITS = r'(?s)("(?:[^"\\]++|\\.)*+"?)|([0-9]{2})[0-9]++'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_reply_fields(messages: DataFrame) -> DataFrame:
    """Add ``parsed``, ``intent``, ``dataset``, ``ambiguous`` and ``reply_text`` from an assistant's ``body``.

    The JSON object may be wrapped in code fences, but not in prose. Fields of the wrong type are treated as missing.
    """
    body = F.when(F.col("speaker") == "assistant", strip("body"))
    unfenced = F.when(
        body.startswith(_FENCE), F.regexp_replace(body, _FENCE_LINE, "")
    ).otherwise(body)
    sanitized = F.regexp_replace(unfenced, _STRING_OR_DIGITS, "$1$2")
    # Spark's JSON parser ignores trailing content after the first value. To detect it, wrap the reply in
    # an array with a sentinel as the second element, which is only reached if the reply ends cleanly.
    wrapped = F.concat(
        F.lit("["), sanitized, F.lit(', {"end_mark": "'), F.md5("body"), F.lit('"}]')
    )
    parsed_messages = messages.withColumn(
        "items",
        F.from_json(wrapped, f"array<struct<{_REPLY_FIELDS}>>", _STRICT_JSON_OPTIONS),
    )
    is_well_formed = "array_size(items) = 2 AND try_cast(get(items, 1).end_mark AS STRING) = md5(body)"
    return parsed_messages.selectExpr(
        "*", f"CASE WHEN {is_well_formed} THEN items[0] END AS reply"
    ).select(
        *messages.columns,
        F.col("reply").isNotNull().alias("parsed"),
        F.coalesce(_get_string_field("intent"), F.lit("unclear")).alias("intent"),
        _get_string_field("dataset").alias("dataset"),
        _get_string_array_field("ambiguous").alias("ambiguous"),
        _get_string_field("message").alias("reply_text"),
    )


def validate_replies(messages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Parse each assistant message and add its dataset's ``experiment_id``, or null if unavailable at the time."""
    replies = with_reply_fields(messages.filter("speaker = 'assistant'").distinct())
    resolved = with_experiment_id(
        replies.withColumn("file_name", F.col("dataset")),
        filter_visible_entries(catalog),
        known_at="sent_at",
    )
    return resolved.select(
        "message_id",
        "parsed",
        "intent",
        "dataset",
        "ambiguous",
        "reply_text",
        "experiment_id",
    )


def _get_string_field(field: str) -> Column:
    return F.expr(
        f"CASE WHEN schema_of_variant(reply.{field}) = 'STRING' THEN string(reply.{field}) END"
    )


def _get_string_array_field(field: str) -> Column:
    items_sql = f"try_cast(reply.{field} AS ARRAY<VARIANT>)"
    all_strings = f"forall({items_sql}, item -> schema_of_variant(item) <=> 'STRING')"
    return F.expr(
        f"CASE WHEN {all_strings} THEN transform({items_sql}, item -> string(item)) END"
    )
