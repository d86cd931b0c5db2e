"""Template-based justifications and narratives for experiment decisions."""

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

# Format arguments: 1 = winning variant, 2 = p-value, 3 = Cohen's d, 4 = effect magnitude.
_JUSTIFICATIONS = {
    "scale_treatment": (
        "%1$s earns the most, and its lead is both statistically significant (p = %2$s) "
        "and of practical size: the effect is %4$s (Cohen's d = %3$s)."
    ),
    "keep_control": (
        "The variants differ statistically (p = %2$s), but the effect is %4$s (Cohen's d = %3$s) "
        "and would hardly show in the business."
    ),
    "collect_more_data": (
        "%1$s is ahead and the gap could matter (Cohen's d = %3$s), "
        "but the data cannot yet tell it from chance (p = %2$s)."
    ),
    "inconclusive": "The data cannot tell the variants apart (p = %2$s), and the effect is %4$s.",
}


def with_narratives(results: DataFrame, translator: Translator) -> DataFrame:
    """Add the ``justification`` of each decision and a short executive ``narrative`` that ends with it."""
    formatted = results.withColumns(
        {
            "p_text": plain_text("p_value", 4),
            "d_text": plain_text("effect_d", 3),
            "size_text": translator.label("magnitude", wording.MAGNITUDES),
        }
    )
    justification = F.coalesce(
        *(
            F.when(
                F.col("recommendation") == code,
                translator.fill(
                    template, "winning_variant", "p_text", "d_text", "size_text"
                ),
            )
            for code, template in _JUSTIFICATIONS.items()
        )
    )
    paragraphs = (
        translator.fill(
            "The experiment compared %s variants: %s.",
            "n_variants",
            F.array_join("group_names", ", "),
        ),
        translator.fill(
            "**%s** came first, with %s of net revenue from %s buyers, at a net margin of %s.",
            "winning_variant",
            money_text("winner_net_revenue"),
            grouped_text("winner_buyers", 0),
            percent_text("winner_margin"),
        ),
        translator.fill(
            "Method: %s, p = %s. The difference %s statistically significant.",
            translator.label("test_method", wording.TEST_METHODS),
            plain_text("headline_p", 6),
            translator.either("significant", "is", "is not"),
        ),
        fill(
            f"**{translator('Recommendation')}:** %s.",
            translator.label("recommendation", wording.RECOMMENDATIONS),
        ),
        F.col("justification"),
    )
    with_justification = formatted.select(
        *results.columns, justification.alias("justification")
    )
    return with_justification.withColumns(
        {
            "narrative": F.concat_ws("\n\n", *paragraphs),
            "narrative_source": F.lit("template"),
            "model_error": F.lit(None).cast("string"),
        }
    )


def risk_texts(translator: Translator) -> Column:
    """Map a decision's ``risk_codes`` to translated descriptions."""
    return F.transform("risk_codes", lambda code: translator.label(code, wording.RISKS))
