"""Hypothesis testing pipeline: check normality, run the appropriate test, then run post-hoc pairwise tests.

================  ==================  ====================
variants          all normal          otherwise
================  ==================  ====================
two               Welch's t           Mann-Whitney U
three or more     one-way ANOVA       Kruskal-Wallis H
================  ==================  ====================

A single shuffle of the values yields the moments, normality results and pooled ranks for all four tests.
Values are shuffled again only for the post-hoc tests of significant Kruskal-Wallis experiments.
"""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from variantry.functions.numbers import round_half_even
from variantry.operators.statistics import normality, omnibus, ranks, two_sample
from variantry.operators.statistics.samples import (
    Histogram,
    Samples,
    best_by,
    moment_aggregates,
    with_group_names,
    pack_as_struct,
    build_variant_pairs,
)
from variantry.scaling.ordered import is_sliced, union_parts
from variantry.scaling.scratch import materialize
from variantry.settings import DEFAULT_SETTINGS, AnalysisSettings

N_PAIRS = "n_variants * (n_variants - 1) DIV 2"

_PAIRED_FIELDS = ("user_group", "n_values", "value_sum", "value_mean", "value_variance")
_TEST_METHOD = """
    CASE WHEN n_variants = 1 THEN 'none'
         WHEN n_variants = 2 THEN IF(all_normal, 'welch', 'mann_whitney')
         ELSE IF(all_normal, 'anova', 'kruskal_wallis')
    END"""


def summarize_variants(
    samples: Samples | Histogram,
    settings: AnalysisSettings = DEFAULT_SETTINGS,
    scope_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return one row per variant with its moments, pooled rank aggregates and ``normality`` result.

    ``scope_filter`` can exclude experiments with a join. Non-skewed experiments are filtered in the
    ranking shuffle, and skewed ones after aggregation.
    """

    def summarize(part: DataFrame) -> DataFrame:
        ordered = ranks.order_statistics(
            ranks.with_mid_ranks(part, samples.keys), samples.variant_keys
        )
        return (
            normality.with_normal_scores(ordered)
            .groupBy(*samples.variant_keys)
            .agg(
                *moment_aggregates(),
                *ranks.rank_aggregates(),
                *normality.shapiro_aggregates(),
            )
        )

    summaries = (
        (
            scope_filter(summarize(part))
            if is_sliced(part)
            else summarize(scope_filter(part))
        )
        for part in samples.parts
    )
    return normality.with_normality(union_parts(summaries), settings.normality_level)


def select_test_methods(variants: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the test method and number of variant pairs for each experiment."""
    experiments = variants.groupBy(*keys).agg(
        F.count("*").alias("n_variants"),
        F.sort_array(F.collect_list("user_group")).alias("group_names"),
        F.bool_and("normality.is_normal").alias("all_normal"),
    )
    return experiments.selectExpr(
        "*", f"{_TEST_METHOD} AS test_method", f"{N_PAIRS} AS n_pairs"
    )


def run_overall_tests(variants: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per experiment with two or more variants, with its ``test_method`` and ``test`` result.

    ``winner`` is the variant with the largest sum. ``a`` and ``b`` are set only for two-variant experiments.
    """
    variant_struct = f"struct({', '.join(_PAIRED_FIELDS)})"
    experiments = omnibus.aggregate_by_experiment(
        omnibus.with_grand_mean(variants, keys),
        keys,
        *omnibus.anova_aggregates(),
        *omnibus.kruskal_wallis_aggregates(),
        F.bool_and("normality.is_normal").alias("all_normal"),
        best_by("value_sum", variant_struct).alias("winner"),
        # With two variants, the pooled ranks equal the pairwise ranks.
        F.expr(
            f"CASE WHEN count(*) = 2 THEN min_by({variant_struct}, user_group) END AS a"
        ),
        F.expr(
            f"CASE WHEN count(*) = 2 THEN max_by({variant_struct}, user_group) END AS b"
        ),
        F.expr(
            "CASE WHEN count(*) = 2 THEN min_by(rank_excess, user_group) END AS rank_excess"
        ),
        F.bool_or("has_ties").alias("has_ties"),
    )
    test_results = (
        experiments.withColumn("test_method", F.expr(_TEST_METHOD))
        .transform(two_sample.with_mann_whitney)
        .transform(two_sample.with_welch)
        .transform(omnibus.with_anova)
        .transform(omnibus.with_kruskal_wallis)
    )
    test_struct = _selected_test_result(
        "welch", "mann_whitney", "anova", "kruskal_wallis"
    )
    return test_results.select(
        *keys,
        "n_variants",
        "all_normal",
        "winner",
        "a",
        "b",
        "test_method",
        test_struct,
    )


def _selected_test_result(*methods: str) -> Column:
    """Build the ``test`` struct (statistic and p-value), selecting among ``methods`` by ``test_method``."""
    cases = " ".join(
        f"WHEN '{name}' THEN struct({name}.statistic AS statistic, {name}.p AS p)"
        for name in methods
    )
    return F.expr(f"CASE test_method {cases} END AS test")


class Inference:
    """Runs all hypothesis tests on one set of samples. Shared intermediate results are materialized once.

    Args:
        samples: the values to compare. They are scanned repeatedly, so pass a histogram unless they are materialized.
        settings: the significance, normality and confidence levels.
        only: the keys of the experiments to test. Defaults to all experiments.
    """

    def __init__(
        self,
        samples: Samples | Histogram,
        settings: AnalysisSettings = DEFAULT_SETTINGS,
        only: DataFrame | None = None,
    ) -> None:
        self.samples = samples
        self.settings = settings
        self.only = only
        self.keys = samples.keys

    def in_scope(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the selected experiments. ``df`` must not contain hot keys."""
        # Materialized ids compress so well that, without the hint, Spark would collect millions of them on the driver.
        return (
            df
            if self.only is None
            else df.join(self.only.hint("shuffle_hash"), self.keys, "semi")
        )

    @cached_property
    def variants(self) -> DataFrame:
        """See :func:`summarize_variants`."""
        return materialize(
            summarize_variants(self.samples, self.settings, self.in_scope), "variants"
        )

    @cached_property
    def experiments(self) -> DataFrame:
        """See :func:`run_overall_tests`."""
        return materialize(run_overall_tests(self.variants, self.keys), "experiments")

    def normality_tests(self) -> DataFrame:
        """Return the Shapiro-Wilk result for each variant."""
        return self.variants.select(
            *self.samples.variant_keys, "n_values", "normality.*"
        )

    def headline_tests(self) -> DataFrame:
        """Return each experiment's overall test, plus group names, CI and effect size if it has two variants."""
        return self._with_estimates(with_group_names(self.experiments)).select(
            *self.keys,
            "n_variants",
            "group_a",
            "group_b",
            "test_method",
            *two_sample.verdict("test", self.settings.significance_level),
            "mean_difference",
            "ci_lower",
            "ci_upper",
            "effect_d",
            F.expr("CASE WHEN n_variants = 2 THEN magnitude END AS magnitude"),
        )

    @cached_property
    def all_pairs(self) -> DataFrame:
        """Post-hoc ``test`` and estimates for every pair in significant experiments with three or more variants."""
        variants = self.variants.join(self._to_follow_up(), self.keys, "semi").select(
            *self.keys, *_PAIRED_FIELDS
        )
        pairs = build_variant_pairs(variants, self.keys).join(
            self._to_follow_up(), self.keys
        )
        return materialize(self._test_pairs(pairs), "pairs")

    def winner_pairs(self) -> DataFrame:
        """Rank and test only the subset of :attr:`all_pairs` that includes the winner, which suffices for a decision."""
        rivals = pack_as_struct(
            self.variants.select(*self.keys, *_PAIRED_FIELDS), self.keys, "rival"
        )
        pairs = (
            self._to_follow_up()
            .join(rivals, self.keys)
            .filter("rival.user_group != winner.user_group")
        )
        ordered_pairs = pairs.selectExpr(
            "*", "least(winner, rival) AS a", "greatest(winner, rival) AS b"
        )
        return self._test_pairs(with_group_names(ordered_pairs.drop("rival")))

    def bonferroni_pairs(self) -> DataFrame:
        """Return :attr:`all_pairs` with a Bonferroni correction for each experiment's number of pairs."""
        pairs = self.all_pairs.withColumn(
            "level", F.expr(f"{self.settings.significance_level}D / ({N_PAIRS})")
        )
        statistic, p_value, significant = two_sample.verdict("test", F.col("level"))
        return pairs.select(
            *self.keys,
            "group_a",
            "group_b",
            "test_method",
            statistic,
            p_value,
            round_half_even("level", 4).alias("adjusted_alpha"),
            significant,
            "effect_d",
            "magnitude",
            "mean_difference",
            "ci_lower",
            "ci_upper",
        )

    def _to_follow_up(self) -> DataFrame:
        significant = self.experiments.filter(
            f"n_variants > 2 AND test.p < {self.settings.significance_level}D"
        )
        return significant.select(*self.keys, "n_variants", "all_normal", "winner")

    def _test_pairs(self, pairs: DataFrame) -> DataFrame:
        rank_stats = ranks.pair_ranks(
            self.samples.parts, pairs.filter("NOT all_normal"), self.keys
        )
        test_results = (
            pairs.join(rank_stats, [*self.keys, "group_a", "group_b"], "left")
            .withColumn(
                "test_method", F.expr("IF(all_normal, 'welch', 'mann_whitney')")
            )
            .transform(two_sample.with_mann_whitney)
            .transform(two_sample.with_welch)
        )
        return self._with_estimates(
            test_results.select(
                *pairs.columns,
                "test_method",
                _selected_test_result("welch", "mann_whitney"),
            )
        )

    def _with_estimates(self, pairs: DataFrame) -> DataFrame:
        return two_sample.with_effect_size(
            two_sample.with_confidence_interval(pairs, self.settings.confidence_level)
        )
