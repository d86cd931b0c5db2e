"""Metrics, statistical tests and decisions for a set of experiments, combined for reporting."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from variantry.operators import decisions
from variantry.operators.metrics import compute_business_metrics
from variantry.operators.reporting import markdown, narratives, prompts, wording
from variantry.operators.statistics.inference import Inference
from variantry.operators.statistics.samples import Samples, best_by
from variantry.scaling.concurrency import run_concurrently
from variantry.scaling.scratch import materialize
from variantry.settings import DEFAULT_SETTINGS, AnalysisSettings


class Analysis:
    """Net revenue analysis of typed observations. Each table is computed lazily on first access.

    Args:
        observations: ``experiment_id``, ``user_group``, ``buyers``, ``commission``, ``cashback``, ``total_sales``.
        settings: thresholds for statistical tests and decisions.
        every_pair: whether all variant pairs will be reported. If not, only pairs that include the winner are tested.
        experiment_ids: the ``experiment_id`` values to analyze. Defaults to all experiments.
        sizes: precomputed observation counts (``n_rows``) per ``experiment_id``, if available.
    """

    def __init__(
        self,
        observations: DataFrame,
        settings: AnalysisSettings = DEFAULT_SETTINGS,
        every_pair: bool = True,
        experiment_ids: DataFrame | None = None,
        sizes: DataFrame | None = None,
    ) -> None:
        self.observations = observations
        self.settings = settings
        self.say = wording.Translator(settings.language)
        self.every_pair = every_pair
        self.inference = Inference(
            Samples(observations, sizes=sizes), settings, experiment_ids
        )

    @cached_property
    def metrics(self) -> DataFrame:
        """Business metrics for each variant."""
        return materialize(
            self.inference.in_scope(compute_business_metrics(self.observations)),
            "metrics",
        )

    @cached_property
    def results(self) -> DataFrame:
        """One row per decided experiment, with its decision, headline test, winner metrics and narratives."""
        experiment_decisions, metrics = run_concurrently(
            self.observations.sparkSession,
            lambda: decisions.decide(
                self.inference, self.inference.all_pairs if self.every_pair else None
            ),
            lambda: self.metrics,
        )
        overview = (
            metrics.filter("avg_daily_net_revenue IS NOT NULL")
            .groupBy("experiment_id")
            .agg(
                F.sort_array(F.collect_list("user_group")).alias("group_names"),
                F.max("experiment_days").alias("period_days"),
                F.max("total_net_revenue").alias("winner_net_revenue"),
                best_by("total_net_revenue", "total_buyers").alias("winner_buyers"),
                best_by("total_net_revenue", "net_margin").alias("winner_margin"),
            )
        )
        decision_summary = experiment_decisions.select(
            "experiment_id", *decisions.DECISION_COLUMNS, "test_method", "headline_p"
        )
        results = narratives.with_narratives(
            decision_summary.join(overview, "experiment_id"), self.say
        )
        if self.settings.narrator is not None:
            results = prompts.generate_narratives(
                self.with_prompts(results), self.settings.narrator
            ).drop("prompt")
        return materialize(results, "results")

    def report_contents(self) -> DataFrame:
        """Return :attr:`results` with the Markdown sections: all report content except the experiment labels."""
        return markdown.with_sections(self.results, self.metrics, self.inference)

    def with_prompts(self, results: DataFrame) -> DataFrame:
        """Add a ``prompt`` column with the LLM prompt used to generate each result's narrative."""
        sections = markdown.with_sections(results, self.metrics, self.inference)
        return sections.select(
            *results.columns,
            prompts.build_prompt(self.settings.language).alias("prompt")
        )
