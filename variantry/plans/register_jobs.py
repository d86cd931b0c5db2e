"""Idempotent jobs that update stored tables incrementally and tolerate out-of-order or redelivered input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from variantry.functions.cells import CELLS
from variantry.operators import ingestion, log_history
from variantry.operators.ingestion import DELIVERY_KEY
from variantry.scaling.concurrency import run_concurrently
from variantry.scaling.hot_keys import join_lookup
from variantry.scaling.scratch import materialize
from variantry.sources.experiment_log import LOG_COLUMNS
from variantry.sources.store import Store


def merge_deliveries(parsed: DataFrame, output_dir: str) -> None:
    """Upsert ``parsed`` files so that :func:`read_current_rows` returns only each file's latest usable version.

    A newer version replaces all rows of the older one. Rows of other files are not rewritten, and only loads that
    contain a redelivered file are read.
    """
    store = Store(parsed.sparkSession, output_dir)
    with store.new_load() as load:
        valid_files = materialize(parsed, "parsed").filter("status = 'ok'")
        versions = ingestion.get_file_statuses(valid_files).select(
            *DELIVERY_KEY, "file_id", "modified_at", "n_records"
        )
        new_versions = load.write(
            "versions", store.unseen(versions, "versions", ["file_id"])
        )
        new_files, latest_versions = run_concurrently(
            store.spark,
            lambda: join_lookup(
                valid_files, new_versions.select("file_id"), ["file_id"], "semi"
            ),
            lambda: materialize(
                _get_latest_two_versions(
                    store.with_history(new_versions, "versions", DELIVERY_KEY)
                ),
                "names",
            ),
        )
        new_rows = ingestion.canonical_rows(new_files, *DELIVERY_KEY)
        if store.has_table("file_register"):
            registry = materialize(
                store.history(
                    latest_versions, "file_register", DELIVERY_KEY, current_only=True
                ),
                "known",
            )
            entries = _carry_over_registry_fields(
                _with_diff_counts(
                    latest_versions, _with_stored_versions(new_rows, store, registry)
                ),
                registry,
            )
        else:
            entries = _with_diff_counts(latest_versions, new_rows).withColumn(
                "rows_load", F.lit(None)
            )
        current_files = join_lookup(
            new_files, latest_versions.select("file_id"), ["file_id"], "semi"
        ).sortWithinPartitions("file_id")
        load.write_all(
            {
                "file_register": entries.withColumn(
                    "rows_load", F.coalesce("rows_load", F.lit(load.name))
                ),
                "file_rows": ingestion.canonical_rows(current_files, *DELIVERY_KEY),
            }
        )


def read_file_registry(store: Store) -> DataFrame:
    """Read each file's current ``file_id``, version and row counts, and diff counts against its previous version."""
    return store.current("file_register", DELIVERY_KEY).drop(
        "previous_file_id", "rows_load"
    )


def read_current_rows(store: Store) -> DataFrame:
    """Read the canonical rows of the current version of every merged file."""
    current_file_ids = read_file_registry(store).select("file_id")
    return join_lookup(
        store.read("file_rows").drop("load"), current_file_ids, ["file_id"], "semi"
    )


def read_latest_results(log: DataFrame, output_dir: str) -> None:
    """Upsert log rows into the :func:`latest_results` table. An older run never overwrites a newer one.

    Invalid rows are quarantined with their rejection reason. Previously loaded rows are identified by a hash
    of all log columns and skipped.
    """
    store = Store(log.sparkSession, output_dir)
    row_hash = F.sha2(F.to_json(F.struct(*LOG_COLUMNS)), 256)
    distinct_rows = log.distinct().withColumns(
        {"digest": row_hash, "defect": log_history.rejection_reason()}
    )
    with store.new_load() as load:
        new_rows = materialize(
            store.unseen(distinct_rows, "loaded_rows", ["digest"]), "log-rows"
        )
        entries = log_history.build_registry_entries(new_rows.filter("defect IS NULL"))
        combined_entries = store.with_history(
            entries, "latest_results", ["experiment_name"], current_only=True
        )
        load.write_all(
            {
                "loaded_rows": new_rows.select("digest"),
                "quarantined_log_rows": new_rows.filter("defect IS NOT NULL").select(
                    *LOG_COLUMNS, "defect"
                ),
                "latest_results": log_history.merge_entries(combined_entries),
            }
        )


def latest_results(store: Store) -> DataFrame:
    """Read the latest logged outcome per experiment name, with its first run time and run count."""
    return store.current("latest_results", ["experiment_name"])


def _get_latest_two_versions(versions: DataFrame) -> DataFrame:
    """Return the current and previous ``file_id``, version count and current row count per delivery key."""
    key_sql = ", ".join(DELIVERY_KEY)
    rank_sql = f"row_number() OVER (PARTITION BY {key_sql} ORDER BY modified_at DESC, file_id DESC) AS age"
    latest_versions = (
        versions.selectExpr("*", rank_sql)
        .filter("age <= 2")
        .groupBy(*DELIVERY_KEY)
        .agg(
            F.min_by("file_id", "age").alias("file_id"),
            F.min_by("n_records", "age").alias("n_rows"),
            F.expr("max(file_id) FILTER (WHERE age = 2) AS previous_file_id"),
        )
    )
    counts = versions.groupBy(*DELIVERY_KEY).agg(F.count("*").alias("n_versions"))
    return latest_versions.join(counts, list(DELIVERY_KEY)).select(
        *DELIVERY_KEY, "file_id", "previous_file_id", "n_versions", "n_rows"
    )


def _with_diff_counts(latest_versions: DataFrame, rows: DataFrame) -> DataFrame:
    """Add ``n_added`` and ``n_removed`` by comparing the current and previous versions' ``rows`` as multisets."""
    redelivered = latest_versions.filter("previous_file_id IS NOT NULL")
    signs = redelivered.selectExpr(
        "stack(2, file_id, 1, previous_file_id, -1) AS (file_id, side)"
    )
    deltas = (
        join_lookup(rows, signs, ["file_id"])
        .groupBy(*DELIVERY_KEY, *CELLS)
        .agg(F.sum("side").alias("surplus"))
    )
    diff_counts = deltas.groupBy(*DELIVERY_KEY).agg(
        F.expr("sum(greatest(surplus, 0)) AS n_added"),
        F.expr("sum(greatest(-surplus, 0)) AS n_removed"),
    )
    return latest_versions.join(diff_counts, list(DELIVERY_KEY), "left").selectExpr(
        *latest_versions.columns,
        "nvl(n_added, n_rows) AS n_added",
        "nvl(n_removed, 0) AS n_removed",
    )


def _with_stored_versions(
    rows: DataFrame, store: Store, registry: DataFrame
) -> DataFrame:
    """Union ``rows`` with the stored rows of the files in ``registry``.

    Only one name per load is collected to the driver, the same as when listing loads.
    """
    loads = {
        load_name for load_name, in registry.select("rows_load").distinct().collect()
    }
    return (
        rows.unionByName(
            store.history(registry, "file_rows", ["file_id"], loads).drop("load")
        )
        if loads
        else rows
    )


def _carry_over_registry_fields(entries: DataFrame, registry: DataFrame) -> DataFrame:
    """Carry over ``rows_load`` and any still-valid diff counts from ``registry`` for unchanged current versions.

    When a late-arriving older version leaves the latest two versions unchanged, their diff is unchanged too.
    This is the only case in which the previous version's rows are no longer available.
    """
    existing = registry.select(
        "file_id",
        "rows_load",
        F.struct("previous_file_id", "n_added", "n_removed").alias("known"),
    )
    return (
        entries.join(existing, "file_id", "left")
        .withColumns(
            {
                column: F.expr(
                    f"IF(known.previous_file_id = previous_file_id, known.{column}, {column})"
                )
                for column in ("n_added", "n_removed")
            }
        )
        .select(*entries.columns, "rows_load")
    )
