"""Materialization of intermediate tables to shared storage, so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from variantry.sources import hadoop_paths

_scoped_tables: ContextVar[list[str] | None] = ContextVar("scoped_tables", default=None)


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back on a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="variantry-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the scratch directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_scratch_dir(spark).rstrip('/')}/variantry-{app_id}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the scratch directory and read it back, truncating its lineage.

    The copy is Parquet, so downstream steps benefit from column pruning and Spark plans joins using its actual
    size. It is deleted when the enclosing :func:`scratch_scope` exits or, without one, when the application ends.
    """
    return _write_and_reload(df, new_scratch_path(df.sparkSession, label), {})


def materialize_and_measure(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the size in bytes. Disables compression and dictionary encoding."""
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    materialized = _write_and_reload(
        df, path, {"compression": "none", "parquet.enable.dictionary": "false"}
    )
    return materialized, hadoop_paths.total_bytes(spark, path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the tables that :func:`materialize` wrote inside the block."""
    paths: list[str] = []
    token = _scoped_tables.set(paths)
    tag = f"variantry-{uuid.uuid4().hex}"
    spark.sparkContext.addJobTag(tag)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        spark.sparkContext.removeJobTag(tag)
        # Adaptive query execution can leave unneeded stages running, and they may still read these tables.
        spark.sparkContext.cancelJobsWithTag(tag)
        for path in paths:
            file_system, hadoop_path = hadoop_paths.resolve(spark, path)
            file_system.delete(hadoop_path, True)


def _write_and_reload(df: DataFrame, path: str, options: dict[str, str]) -> DataFrame:
    df.write.options(**options).parquet(path)
    if (paths := _scoped_tables.get()) is not None:
        paths.append(path)
    else:
        file_system, hadoop_path = hadoop_paths.resolve(df.sparkSession, path)
        file_system.deleteOnExit(hadoop_path)
    return df.sparkSession.read.schema(df.schema).parquet(
        hadoop_paths.escape_glob(path)
    )
