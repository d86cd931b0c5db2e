"""Read and write individual files from Spark tasks, on any file system that PyArrow supports."""

import posixpath
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from variantry.functions import names
from variantry.scaling.batches import iter_slices, small_batches
from variantry.scaling.hot_keys import task_count
from variantry.sources import hadoop_paths


def file_system_of(uri: str) -> fs.FileSystem:
    """Return the PyArrow file system for a fully qualified Hadoop path."""
    scheme, authority, _ = _split_uri(uri)
    if scheme == "file":
        return fs.LocalFileSystem()
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )[0]


def get_filesystem_path(uri: str) -> str:
    """Convert a Hadoop URI to a PyArrow path. Object store paths are prefixed with the bucket or container."""
    scheme, authority, path = _split_uri(uri)
    return (
        path
        if scheme in ("file", "hdfs", "viewfs")
        else authority.partition("@")[0] + path
    )


def write_files(
    df: DataFrame,
    root: str,
    spread: bool = True,
    render: Callable[..., bytes] | None = None,
) -> None:
    """Write each row's ``content`` to ``<root>/<folder>/<name>``. Text is written as UTF-8.

    File names come from data, so they are sanitized with :func:`names.stored_name`. Only files with a matching name
    are overwritten, so task retries are idempotent. If ``spread`` is true, rows are repartitioned before writing.

    If ``render`` is given, ``content`` is a struct of its keyword arguments, and each file is rendered just before it
    is written. A UDF would need a second Python worker per task and pass every file through the JVM.
    """
    spark = df.sparkSession
    uri = hadoop_paths.qualify(spark, root)
    hadoop_paths.make_folder(spark, uri)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system = file_system_of(uri)
        for batch in iter_slices(batches):
            folders = batch["folder"].to_pylist()
            for folder in set(folders):
                file_system.create_dir(posixpath.join(get_filesystem_path(uri), folder))
            for folder, name, content in zip(
                folders, batch["name"].to_pylist(), batch["content"]
            ):
                path = posixpath.join(get_filesystem_path(uri), folder, name)
                data = render(**content.as_py()) if render else content.as_py()
                with file_system.open_output_stream(path, compression=None) as out:
                    out.write(data)
            yield pa.record_batch({"n_files": [batch.num_rows]})

    files_df = df.select(
        names.stored_path(F.col("folder")).alias("folder"),
        names.stored_name(F.col("name")).alias("name"),
        F.col("content") if render else F.col("content").cast("binary"),
    )
    output_df = (
        files_df.repartition(task_count(spark), "folder", "name")
        if spread
        else files_df
    )
    with small_batches(spark):
        output_df.mapInArrow(write_partition, "n_files long").write.format("noop").mode(
            "append"
        ).save()


def _split_uri(uri: str) -> tuple[str, str, str]:
    """Return (scheme, authority, path). Hadoop paths are not percent-encoded, so a URL parser would misread them."""
    return re.fullmatch(r"([^:]+):(?://([^/]*))?(.*)", uri, re.DOTALL).groups("")
