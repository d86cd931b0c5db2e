"""Report labels for the codes in the result tables, and translation helpers."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from variantry.functions.text import fill, lookup_label
from variantry.operators.reporting.portuguese import PORTUGUESE

RECOMMENDATIONS = {
    "scale_treatment": "Roll the winning variant out to all users",
    "keep_control": "Leave things as they are",
    "collect_more_data": "Let the experiment run longer",
    "inconclusive": "Favour no variant: the result is inconclusive",
}

RISKS = {
    "small_effect": "The effect is small, so a full roll-out may gain little.",
    "not_worth_change": "The difference is real but may be too slight to repay the cost of switching.",
    "may_be_chance": "The gap seen so far could be chance.",
    "delay_without_insight": "Running on unchanged may cost time and show nothing new.",
}

TEST_METHODS = {
    "welch": "Welch's t-test",
    "mann_whitney": "Mann-Whitney U test",
    "anova": "One-way ANOVA",
    "kruskal_wallis": "Kruskal-Wallis test",
}

NORMALITY_NOTES = {
    "too_small": "the sample is too small",
    "zero_variance": "the sample has zero variance",
}

MAGNITUDES = {name: name for name in ("negligible", "small", "medium", "large")}

# Format of an experiment's duration in days, used in the experiment log and JSON documents.
PERIOD_FORMAT = "%s dias"


class Translator(NamedTuple):
    """Translate English phrases into the report's ``language``. Names and number formats are not localised."""

    language: str = "English"

    def __call__(self, phrase: str) -> str:
        return PORTUGUESE[phrase] if self.language == "Portuguese" else phrase

    def fill(self, template: str, *values: Column | str) -> Column:
        """Translate ``template`` and format it with ``values``."""
        return fill(self(template), *values)

    def label(self, code: Column | str, labels: Mapping[str, str]) -> Column:
        """Return the translated label for ``code``."""
        return lookup_label(code, {key: self(label) for key, label in labels.items()})

    def either(self, condition: str, if_true: str, if_false: str) -> Column:
        """Select one of two translated phrases based on a boolean column."""
        return F.when(F.col(condition), self(if_true)).otherwise(self(if_false))
