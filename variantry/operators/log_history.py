"""Build run history from the experiment log. The sheet is edited manually, so it may contain invalid rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from variantry.scaling.ordered import (
    last_non_null_aggregate,
    with_running_aggregates,
    total,
)
from variantry.scaling.scratch import materialize

_RUN_ORDER = ("logged_at", "decision", "winning_variant")
_RUN_STRUCT = f"struct({', '.join(_RUN_ORDER)})"
_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z\z"


def rejection_reason() -> Column:
    """Return 'missing_name' or 'bad_time' for an invalid log row, or null for a valid one."""
    return F.expr(f"""
        CASE WHEN nvl(experiment_name, '') = '' THEN 'missing_name'
             WHEN try_cast(logged_at AS TIMESTAMP) IS NULL OR NOT logged_at RLIKE r'{_TIMESTAMP_PATTERN}' THEN 'bad_time'
        END""")


def get_valid_runs(log: DataFrame) -> DataFrame:
    """Return the valid log rows with exact duplicates removed."""
    return log.filter(rejection_reason().isNull()).distinct()


def build_registry_entries(runs: DataFrame) -> DataFrame:
    """Build one registry entry per experiment name with its latest outcome, earliest timestamp and run count."""
    run_entries = runs.selectExpr(
        "experiment_name", *_RUN_ORDER, "logged_at AS first_logged_at", "1L AS n_runs"
    )
    return merge_entries(run_entries)


def merge_entries(entries: DataFrame) -> DataFrame:
    """Merge registry entries covering disjoint runs into one per experiment name. Input order doesn't matter."""
    merged = entries.groupBy("experiment_name").agg(
        F.expr(f"max({_RUN_STRUCT}) AS last_run"),
        F.min("first_logged_at").alias("first_logged_at"),
        F.sum("n_runs").alias("n_runs"),
    )
    return merged.select("experiment_name", "last_run.*", "first_logged_at", "n_runs")


def find_decision_changes(runs: DataFrame) -> DataFrame:
    """Return the runs whose decision or winner differs from the previous run with the same experiment name."""
    # Among runs with the same timestamp and outcome, only the first can be a change, so collapse them to a count.
    outcomes = runs.groupBy("experiment_name", *_RUN_ORDER).agg(
        F.count("*").alias("n_runs")
    )
    history = with_running_aggregates(
        materialize(outcomes, "logged-outcomes"),
        ["experiment_name"],
        _RUN_ORDER,
        n_before=total("n_runs"),
        previous=last_non_null_aggregate(_RUN_STRUCT),
    )
    unchanged_sql = "decision <=> previous.decision AND winning_variant <=> previous.winning_variant"
    return history.filter(f"n_before > 0 AND NOT ({unchanged_sql})").selectExpr(
        "experiment_name",
        "n_before + 1 AS run_no",
        *_RUN_ORDER,
        "previous.decision AS previous_decision",
        "previous.winning_variant AS previous_winner",
        "unix_seconds(timestamp(logged_at)) - unix_seconds(timestamp(previous.logged_at)) AS seconds_between",
    )
