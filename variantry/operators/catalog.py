"""Operations on the experiment file catalog: listing and labeling entries, and resolving requests to them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from variantry.functions import names
from variantry.scaling.hot_keys import join_lookup
from variantry.scaling.ordered import with_running_aggregates, total


def filter_visible_entries(catalog: DataFrame) -> DataFrame:
    """Return the entries visible to users: those whose file name ends in '.csv' (case-sensitive)."""
    return catalog.filter(F.col("file_name").endswith(".csv"))


def number_visible_entries(catalog: DataFrame) -> DataFrame:
    """Return the visible entries with ``list_no``, their 1-based position in the folder, ordered by file name."""
    running_counts = with_running_aggregates(
        filter_visible_entries(catalog),
        ["folder_id"],
        ["file_name"],
        n_before=total("1L"),
    )
    return running_counts.selectExpr(*catalog.columns, "n_before + 1 AS list_no")


def with_row_counts(entries: DataFrame, rows: DataFrame) -> DataFrame:
    """Add ``n_rows``, the number of ``rows`` for each entry."""
    row_counts = rows.groupBy("experiment_id").agg(F.count("*").alias("n_rows"))
    return entries.join(row_counts, "experiment_id", "left").fillna({"n_rows": 0})


def with_labels(entries: DataFrame) -> DataFrame:
    """Derive ``experiment_name`` and ``partner`` from ``file_name``, and add ``report_file``.

    Existing ``experiment_name`` and ``partner`` values are preserved unless they are null or empty.
    """
    default_labels = {
        "experiment_name": names.experiment_name("file_name"),
        "partner": names.extract_partner_name("file_name"),
    }
    labeled_entries = entries.withColumns(
        {
            label: (
                F.coalesce(F.nullif(label, F.lit("")), default)
                if label in entries.columns
                else default
            )
            for label, default in default_labels.items()
        }
    )
    return labeled_entries.withColumn(
        "report_file", names.report_file("experiment_name")
    )


def with_collision_flag(labeled_entries: DataFrame) -> DataFrame:
    """Add ``collides``, which is true if another entry in the same folder has the same ``report_file``."""
    report_keys = ["folder_id", "report_file"]
    collisions = (
        labeled_entries.groupBy(*report_keys)
        .agg((F.count("*") > 1).alias("collides"))
        .filter("collides")
    )
    return join_lookup(labeled_entries, collisions, report_keys, "left").fillna(
        {"collides": False}
    )


def resolve_requests(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Deduplicate requests, extract ``file_name`` from the path and look up ``experiment_id`` as of request time."""
    file_requests = requests.distinct().withColumn(
        "file_name", F.substring_index("dataset_path", "/", -1)
    )
    return with_experiment_id(file_requests, catalog, known_at="requested_at")


def with_experiment_id(rows: DataFrame, catalog: DataFrame, known_at: str) -> DataFrame:
    """Add ``experiment_id`` by ``folder_id`` and ``file_name``, or null if the file didn't exist at ``known_at``."""
    earliest_entries = catalog.groupBy("folder_id", "file_name").agg(
        F.expr("min(struct(added_at, experiment_id)) AS entry")
    )
    joined = join_lookup(rows, earliest_entries, ["folder_id", "file_name"], "left")
    return joined.selectExpr(
        *rows.columns,
        f"CASE WHEN entry.added_at <= {known_at} THEN entry.experiment_id END AS experiment_id",
    )


def rows_of(rows: DataFrame, entries: DataFrame) -> DataFrame:
    """Filter ``rows`` to the experiments in ``entries``."""
    return join_lookup(
        rows, entries.select("experiment_id").distinct(), ["experiment_id"], "semi"
    )
