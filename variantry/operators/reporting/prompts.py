"""Generate executive narratives with a caller-supplied language model.

The model only summarises results. All metrics and the decision itself are computed before it is called.
"""

from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from variantry.functions.numbers import percent_text
from variantry.functions.text import fill, lookup_label
from variantry.operators.reporting import wording
from variantry.scaling.hot_keys import task_count
from variantry.settings import ModelFactory

_PROMPT_TEMPLATE = """\
Summarise this cashback experiment for executives, in %s, in at most five short Markdown paragraphs.
Avoid jargon. Quote only figures given below, and present the decision as made.

Decision: %s. Winner: %s. Confidence: %s.
Reason: %s

Metrics:
%s

Tests:
%s

Risks:
%s
"""


def build_prompt(language: str) -> Column:
    """Build the narrative prompt from the result and report section columns."""
    return fill(
        _PROMPT_TEMPLATE,
        F.lit(language),
        lookup_label("recommendation", wording.RECOMMENDATIONS),
        "winning_variant",
        percent_text("confidence", 1),
        "justification",
        "metrics_table",
        "findings",
        "risks",
    )


def generate_narratives(prompts: DataFrame, model_factory: ModelFactory) -> DataFrame:
    """Replace each ``narrative`` with the model's response to the row's ``prompt``.

    Falls back to the template narrative if the model fails to initialise or respond. ``narrative_source`` records
    which was used, and ``model_error`` records any exception. Model calls are expensive and nondeterministic,
    so materialize the result before reading it more than once.
    """

    @F.pandas_udf("text string, error string")
    def query_model(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model, init_error = _try_call(model_factory)
        for batch in batches:
            responses = [
                (
                    _try_call(_call_model, model, text)
                    if init_error is None
                    else (None, init_error)
                )
                for text in batch
            ]
            yield pd.DataFrame(responses, columns=["text", "error"])

    repartitioned = prompts.repartition(
        task_count(prompts.sparkSession), "experiment_id"
    )
    return (
        repartitioned.withColumn("reply", query_model.asNondeterministic()("prompt"))
        .withColumns(
            {
                "narrative": F.coalesce("reply.text", "narrative"),
                "narrative_source": F.when(
                    F.isnotnull("reply.text"), "model"
                ).otherwise(F.col("narrative_source")),
                "model_error": F.col("reply.error"),
            }
        )
        .drop("reply")
    )


def _call_model(model: Callable[[str], str], text: str) -> str | None:
    return model(text).strip() or None


def _try_call(func: Callable[..., Any], *args: object) -> tuple[Any, str | None]:
    """Call ``func`` and return ``(result, error)``. Failures in external model code must not abort an analysis."""
    try:
        return func(*args), None
    except Exception as error:
        return None, f"{type(error).__name__}: {error}"
