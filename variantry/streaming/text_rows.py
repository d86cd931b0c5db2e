"""Validate experiments incrementally as their raw text rows arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from variantry.operators import validation
from variantry.sources.store import Load, Store
from variantry.streaming.sink import start_stream


def track_validity(
    feed: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Quarantine invalid rows as they arrive and update each experiment's validation status.

    Valid rows are not retained. Each batch writes row counts per variant and partner, and the status is derived
    from the experiment's cumulative counts, so it can change from valid to invalid or vice versa.
    """

    def validate_batch(load: Load, batch_df: DataFrame) -> None:
        invalid_df = load.write(
            "quarantined_rows", validation.get_invalid_rows(batch_df)
        )
        invalid_counts_df = invalid_df.groupBy("experiment_id").agg(
            F.count("*").alias("n_bad_rows"),
            F.expr("min(struct(received_at, row_id)) AS first_bad"),
        )
        row_counts_df = (
            validation.nullify_missing_markers(batch_df)
            .groupBy("experiment_id", "user_group", "partner")
            .agg(F.count("*").alias("n_rows"))
        )
        batch_counts_df = invalid_counts_df.unionByName(
            row_counts_df, allowMissingColumns=True
        ).sortWithinPartitions("experiment_id")
        count_history_df = store.with_history(
            load.write("tallies", batch_counts_df), "tallies", ["experiment_id"]
        )
        statuses_df = count_history_df.groupBy("experiment_id").agg(
            F.sum("n_rows").alias("n_rows"),
            F.expr("nvl(sum(n_bad_rows), 0) AS n_bad_rows"),
            F.expr("min(first_bad).row_id AS first_bad_row_id"),
            F.count_distinct("user_group").alias("n_groups"),
            F.count_distinct("partner").alias("n_partners"),
        )
        is_valid_expr = f"n_bad_rows = 0 AND n_groups >= {validation.MIN_VARIANTS} AND n_partners = 1 AS is_valid"
        load.write("validity", statuses_df.selectExpr("*", is_valid_expr))

    return start_stream(
        feed,
        store,
        validate_batch,
        {"tallies": None, "validity": ["experiment_id"]},
        every,
    )


def read_current_validity(store: Store) -> DataFrame:
    """Read the current validation statuses maintained by :func:`track_validity`."""
    return store.current("validity", ["experiment_id"])
