"""An append-only output store in which each run commits its tables atomically.

A run writes a *load* to ``<folder>/tables/load=<number>-<label>/<table>/``, then commits it with a marker file.
Readers see only committed loads, so a failed run affects no table and can safely be retried. Data is never
overwritten or deleted: a table is the union of all its loads (``read``) or, with upsert semantics, the latest
record for each key (``current``).

Only one job may write to a store at a time.
"""

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from posixpath import dirname

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from variantry.scaling.concurrency import run_concurrently
from variantry.scaling.hot_keys import SkewAwareLookup
from variantry.scaling.scratch import scratch_scope
from variantry.sources import hadoop_paths

_COMPLETE_MARKER = "_COMPLETE"
_SNAPSHOT = "snapshot"

# Maps each table name to its upsert keys, a function that merges its rows, or None to keep all rows.
TableKeys = Mapping[str, Sequence[str] | Callable[[DataFrame], DataFrame] | None]


class Load:
    """The set of tables written by a single run."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.name = folder.rpartition("load=")[2]

    def path(self, table: str) -> str:
        """Return the path of ``table`` within this load."""
        return f"{self.folder}/{table}"

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return the stored copy."""
        df.write.parquet(self.path(table))
        return self.spark.read.schema(df.schema).parquet(
            hadoop_paths.escape_glob(self.path(table))
        )

    def write_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Write independent tables concurrently and return the stored copies."""
        return run_concurrently(
            self.spark,
            *(partial(self.write, table, df) for table, df in tables.items()),
        )


class Store:
    """Manages the loads in one output directory."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = hadoop_paths.qualify(spark, folder)
        self._tables = f"{self.folder}/tables"

    @contextmanager
    def new_load(self, label: str = "run") -> Iterator[Load]:
        """Start a load and commit it if the block exits without an error.

        Scratch tables created in the block are deleted on exit, so only data written to the load remains readable.
        """
        load_numbers = [
            int(path.rpartition("load=")[2].partition("-")[0])
            for path in self._glob("load=*")
        ]
        load = Load(
            self.spark,
            f"{self._tables}/load={max(load_numbers, default=0) + 1:08d}-{label}",
        )
        with scratch_scope(self.spark):
            yield load
        hadoop_paths.touch(self.spark, load.path(_COMPLETE_MARKER))

    def has_load(self, label: str) -> bool:
        """Return whether a load with this label has been committed."""
        return bool(self._glob(f"load=????????-{label}/{_COMPLETE_MARKER}"))

    def has_table(self, table: str) -> bool:
        """Return whether any committed load contains ``table``."""
        return bool(self._paths(table))

    def read(
        self,
        table: str,
        reader: DataFrameReader | None = None,
        loads: Collection[str] | None = None,
    ) -> DataFrame:
        """Read ``table`` from all committed loads, or only ``loads``, including the ``load`` partition column."""
        paths = [
            path
            for path in self._paths(table)
            if loads is None or dirname(path).rpartition("load=")[2] in loads
        ]
        if not paths:
            raise FileNotFoundError(
                f"No complete load in {self.folder} has the table {table!r}."
            )
        reader = reader or self.spark.read.format("parquet")
        return reader.option("basePath", self._tables).load(
            [hadoop_paths.escape_glob(path) for path in paths]
        )

    def current(self, table: str, keys: Sequence[str]) -> DataFrame:
        """Return the upserted view of ``table``: the most recently loaded record for each key."""
        return _get_latest_records(self.read(table), keys)

    def unseen(self, df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose key is not yet in ``table``."""
        return (
            df.join(self.read(table).select(*keys), list(keys), "anti")
            if self.has_table(table)
            else df
        )

    def with_history(
        self, df: DataFrame, table: str, keys: Sequence[str], current_only: bool = False
    ) -> DataFrame:
        """Union ``df`` with the stored rows that match its keys; see :meth:`history`."""
        if not self.has_table(table):
            return df
        return df.unionByName(
            self.history(df, table, keys, current_only=current_only).drop("load")
        )

    def history(
        self,
        df: DataFrame,
        table: str,
        keys: Sequence[str],
        loads: Collection[str] | None = None,
        current_only: bool = False,
    ) -> DataFrame:
        """Return stored rows matching the keys in ``df``, as in :meth:`read`, or :meth:`current` if ``current_only``.

        If the first key is an integer ID and the table was written sorted by it, the scan skips unrelated ID ranges.
        """
        key_lookup = SkewAwareLookup(df.select(*keys).distinct(), keys)
        stored = self.read(table, loads=loads)
        if isinstance(stored.schema[keys[0]].dataType, IntegralType):
            stored = stored.filter(_build_key_range_filter(key_lookup.table, keys[0]))
        history = key_lookup.join(stored, "semi")
        return _get_latest_records(history, keys) if current_only else history

    def compact(self, tables: TableKeys) -> None:
        """Write a full snapshot of ``tables`` without superseded rows. Readers then skip those tables' earlier loads.

        A table is compacted only once the bytes added since its last snapshot reach that snapshot's size. This caps
        total snapshot storage at about twice that of the other loads, however often this is called.
        """

        def compact_table(table: str) -> DataFrame:
            merge_rule, df = tables[table], self.read(table)
            if callable(merge_rule):
                return merge_rule(df.drop("load"))
            return (
                _get_latest_records(df, merge_rule) if merge_rule else df.drop("load")
            )

        if tables_to_compact := [table for table in tables if self._has_doubled(table)]:
            with self.new_load(_SNAPSHOT) as load:
                load.write_all(
                    {table: compact_table(table) for table in tables_to_compact}
                )

    def _has_doubled(self, table: str) -> bool:
        base_size, *delta_sizes = (
            hadoop_paths.total_bytes(self.spark, path) for path in self._paths(table)
        )
        return sum(delta_sizes) >= base_size

    def _paths(self, table: str) -> list[str]:
        """Return the paths of ``table`` in committed loads, starting from its latest snapshot."""
        committed_loads = set(map(dirname, self._glob(f"load=*/{_COMPLETE_MARKER}")))
        paths = [
            path
            for path in self._glob(f"load=*/{table}")
            if dirname(path) in committed_loads
        ]
        snapshot_indices = [
            index
            for index, path in enumerate(paths)
            if dirname(path).endswith(f"-{_SNAPSHOT}")
        ]
        return paths[max(snapshot_indices, default=0) :]

    def _glob(self, pattern: str) -> list[str]:
        return hadoop_paths.glob(
            self.spark, f"{hadoop_paths.escape_glob(self._tables)}/{pattern}"
        )


def _get_latest_records(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    newest_first = Window.partitionBy(*keys).orderBy(F.desc("load"))
    return (
        df.withColumn("age", F.row_number().over(newest_first))
        .filter("age = 1")
        .drop("load", "age")
    )


def _build_key_range_filter(df: DataFrame, key: str) -> Column:
    """Build a range filter covering the ``key`` values in ``df``, for Parquet predicate pushdown.

    IDs increase over time, so most active IDs are recent, with a few much lower long-lived ones. Using one
    range per power of two separates them and produces at most 128 ranges.
    """
    magnitude = F.floor(F.signum(key) * F.log2(F.abs(F.col(key).cast("double")) + 1))
    ranges = (
        df.dropna(subset=key).groupBy(magnitude).agg(F.min(key), F.max(key)).collect()
    )
    return F.expr(
        " OR ".join(
            f"({key} >= {low}L AND {key} <= {high}L)" for _, low, high in ranges
        )
        or "false"
    )
