"""Analysis thresholds and options."""

from collections.abc import Callable
from dataclasses import dataclass

# Called once per task to load a language model or open a client. Returns a function that maps a prompt to a response.
ModelFactory = Callable[[], Callable[[str], str]]

LANGUAGES = ("English", "Portuguese")


@dataclass(frozen=True)
class AnalysisSettings:
    """Settings for the statistical tests, the decision rule and narrative generation.

    Attributes:
        significance_level: a test is significant when its p-value is below this threshold.
        confidence_level: coverage of the confidence intervals for mean differences.
        normality_level: a sample is treated as normal when its Shapiro-Wilk p-value is above this threshold.
        practical_effect: the minimum absolute Cohen's d considered practically significant.
        narrator: factory for the language model that writes executive narratives. If None, a template is used.
        language: one of ``LANGUAGES``; applies to reports, charts and both generated and templated narratives.
    """

    significance_level: float = 0.05
    confidence_level: float = 0.95
    normality_level: float = 0.05
    practical_effect: float = 0.2
    narrator: ModelFactory | None = None
    language: str = "English"

    def __post_init__(self) -> None:
        for name in ("significance_level", "confidence_level", "normality_level"):
            if not 0 < getattr(self, name) < 1:
                raise ValueError(
                    f"{name} must lie strictly between 0 and 1, got {getattr(self, name)}"
                )
        if not self.practical_effect > 0:
            raise ValueError(
                f"practical_effect must be positive, got {self.practical_effect}"
            )
        if self.language not in LANGUAGES:
            raise ValueError(
                f"language must be one of {LANGUAGES}, got {self.language!r}"
            )


DEFAULT_SETTINGS = AnalysisSettings()
