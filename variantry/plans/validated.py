"""Shared pipeline for all jobs on raw text rows: validate, then analyze the valid experiments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from variantry.functions.cells import MONEY_CELLS
from variantry.operators import validation
from variantry.operators.analysis import Analysis
from variantry.operators.preparation import cast_columns
from variantry.scaling.scratch import materialize
from variantry.settings import DEFAULT_SETTINGS, AnalysisSettings


class ValidatedAnalysis(Analysis):
    """Analysis of the ``experiments`` whose raw text ``rows`` pass validation.

    The text is parsed once into a narrow table of each row's validation errors, numeric values and hash. Invalid
    experiments are filtered out during shuffles the analysis already requires, so filtering adds no extra shuffle.

    Attributes:
        checked: validation results, with ``n_rows`` and ``errors`` for each of the ``experiments``.
    """

    def __init__(
        self,
        experiments: DataFrame,
        rows: DataFrame,
        settings: AnalysisSettings = DEFAULT_SETTINGS,
        every_pair: bool = True,
    ) -> None:
        columns = [
            "experiment_id",
            "user_group",
            "partner",
            "faults",
            "buyers",
            *MONEY_CELLS,
            *validation.ROW_HASH_COLUMNS,
        ]
        flagged_rows = validation.with_cell_errors(validation.with_row_hash(rows))
        observations = materialize(
            cast_columns(flagged_rows).select(columns), "observations"
        )
        experiment_ids = experiments.select("experiment_id").distinct()
        validation_results = materialize(
            validation.check_experiments(observations, experiment_ids), "checked"
        )
        self.checked = validation_results.filter("in_catalog")
        super().__init__(
            observations,
            settings,
            every_pair,
            validation.get_valid_experiments(self.checked),
            sizes=validation_results,
        )

    def findings(self) -> DataFrame:
        """Return all failed validation checks, including warnings."""
        return validation.findings(
            validation.with_warnings(self.checked, self.observations)
        )

    def outcomes(self, entries: DataFrame) -> DataFrame:
        """Left-join the results to ``entries`` (one per experiment) and set ``status`` to 'analyzed' or 'invalid'."""
        status = F.when(F.isnull("recommendation"), "invalid").otherwise("analyzed")
        return entries.join(self.results, "experiment_id", "left").withColumn(
            "status", status
        )
