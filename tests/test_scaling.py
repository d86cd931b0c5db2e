"""Tests that skew handling distributes hot keys and preserves results, and intermediate tables use shared storage."""

import os
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import collect, settings
from variantry.scaling.hot_keys import (
    MAX_BROADCAST_BYTES,
    MAX_GROUP_ROWS,
    join_lookup,
    salted_join,
)
from variantry.scaling.ordered import (
    SLICE,
    last_non_null_aggregate,
    split_ordered_groups,
    with_running_aggregates,
    min_aggregate,
    total,
)
from variantry.scaling.scratch import materialize, scratch_scope, get_scratch_dir
from variantry.sources.store import Store
from variantry.sources.task_files import get_filesystem_path, write_files


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame of 3,000 rows, a third of which have key 0."""
    return spark.range(3000).selectExpr(
        "id",
        "IF(id % 3 = 0, 0, id % 300) AS key",
        "IF(id % 211 = 0, hash(id), NULL) AS rare",
    )


def test_hot_group_is_split_into_balanced_contiguous_slices(spark, skewed):
    with settings(spark, {MAX_GROUP_ROWS: "100"}):
        regular_df, hot_df = split_ordered_groups(skewed, ["key"], ["id"])
    slices = sorted(
        hot_df.groupBy(SLICE).agg(F.min("id"), F.max("id"), F.count("*")).collect()
    )
    assert regular_df.count() == 2000 and sum(size for *_, size in slices) == 1000
    assert max(size for *_, size in slices) <= 100
    assert all(
        prev_slice[2] < next_slice[1]
        for prev_slice, next_slice in zip(slices, slices[1:])
    )


def test_sliced_running_aggregates_match_window_functions(spark, skewed):
    frame = "OVER (PARTITION BY key ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    expected = skewed.selectExpr(
        "*",
        f"nvl(sum(id) {frame}, 0)",
        f"min(rare) {frame}",
        f"last(rare, true) {frame}",
    )
    with settings(spark, {MAX_GROUP_ROWS: "100"}):
        result = with_running_aggregates(
            skewed,
            ["key"],
            ["id"],
            a=total("id"),
            b=min_aggregate("rare"),
            c=last_non_null_aggregate("rare"),
        )
    assert sorted(result.collect()) == sorted(expected.collect())


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_above_broadcast_threshold_matches_regular_join(
    spark, skewed, monkeypatch, how
):
    monkeypatch.setattr("variantry.scaling.hot_keys.HOTTEST_KEYS", 5)
    df = skewed.withColumn("key", F.expr("IF(id % 7 = 0, NULL, key)"))
    lookup_df = spark.range(0, 300, 2).selectExpr("id AS key", "-id AS label")
    with settings(spark, {MAX_BROADCAST_BYTES: "100"}):
        joined = join_lookup(df, lookup_df, ["key"], how)
    assert joined.columns[:3] == df.columns
    assert collect(joined.orderBy("id")) == collect(
        df.join(lookup_df, "key", how).orderBy("id")
    )


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_large_lookup_join_keeps_hot_key_distributed(spark, skewed, hot_key):
    df = skewed.withColumn("key", F.expr(f"int(IF(key = 0, {hot_key}, key))"))
    limits = {
        MAX_BROADCAST_BYTES: "100",
        MAX_GROUP_ROWS: "100",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, limits):
        joined = join_lookup(
            df,
            spark.range(300).selectExpr("id AS key", "-id AS label"),
            ["key"],
            "left",
        )
        rows = joined.withColumn("task", F.spark_partition_id()).collect()
    assert len(rows) == 3000 and all(
        row.label == (row.key and -row.key) for row in rows
    )
    assert max(Counter(row.task for row in rows if not row.key).values()) <= 300


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed):
    right = spark.range(60).selectExpr("IF(id < 50, 0, id) AS key", "id AS other")
    with settings(spark, {MAX_GROUP_ROWS: "100"}):
        joined = salted_join(skewed, right, ["key"], "id")
    assert (
        joined.orderBy("id", "other").collect()
        == skewed.join(right, "key").orderBy("id", "other").collect()
    )
    assert (
        joined.filter("key = 0").select(F.spark_partition_id()).distinct().count() > 1
    )


def test_scratch_tables_use_checkpoint_dir_and_cleanup_is_scoped(spark):
    [unscoped_file] = materialize(spark.range(1).coalesce(1), "kept").inputFiles()
    with scratch_scope(spark):
        [scoped_file] = materialize(spark.range(1).coalesce(1), "scoped").inputFiles()
    assert get_filesystem_path(unscoped_file).startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert os.path.exists(get_filesystem_path(unscoped_file)) and not os.path.exists(
        get_filesystem_path(scoped_file)
    )


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_load_commits_atomically(spark, tmp_path):
    store = Store(spark, str(tmp_path / "out [1]"))

    def write(load, *rows):
        load.write("items", spark.createDataFrame(rows, "key string, value long"))

    with store.new_load() as load:
        write(load, ("a", 1), ("a", 2), ("b", 3))
    with pytest.raises(InterruptedError), store.new_load("stopped") as load:
        write(load, ("b", 4))
        raise InterruptedError
    with store.new_load("again") as load:
        write(load, ("a", 5))

    assert store.has_load("again") and not store.has_load("stopped")
    assert sorted(row.value for row in store.read("items").collect()) == [1, 2, 3, 5]
    assert sorted(store.current("items", ["key"]).collect()) == [("a", 5), ("b", 3)]


def test_compaction_preserves_data_and_reduces_load_count(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    tables = ["appended", "upserted", "other"]

    def write_load(*rows):
        with store.new_load() as load:
            load.write_all(
                dict.fromkeys(tables, spark.createDataFrame(rows, ["key", "value"]))
            )

    write_load(("a", 1), ("b", 2))
    write_load(("a", 3))
    write_load(("a", 6))
    store.compact({"appended": None, "upserted": ["key"]})
    write_load(("c", 4), ("a", 5))

    assert sorted(row.value for row in store.read("appended").collect()) == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]
    assert sorted(store.current("upserted", ["key"]).collect()) == [
        ("a", 5),
        ("b", 2),
        ("c", 4),
    ]
    n_loads = {
        table: store.read(table).select("load").distinct().count() for table in tables
    }
    assert n_loads == {"appended": 2, "upserted": 2, "other": 4}


def test_repeated_compaction_has_bounded_write_amplification(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for batch in range(12):
        with store.new_load() as load:
            load.write(
                "items",
                spark.range(5000, numPartitions=1).selectExpr(
                    f"xxhash64(id, {batch}) AS item"
                ),
            )
        store.compact({"items": None})
    input_bytes, snapshot_bytes = (
        sum(part.stat().st_size for part in tmp_path.glob(f"tables/*-{label}/*/*"))
        for label in ("run", "snapshot")
    )
    assert (
        store.read("items").count() == 60_000 and 0 < snapshot_bytes <= 2 * input_bytes
    )


def test_history_read_pushes_down_id_range_filters(spark, tmp_path, capsys):
    store = Store(spark, str(tmp_path))
    with store.new_load() as load:
        load.write("items", spark.range(-10, 10_000))
    ids = [-7, 0, 2, 9_000, 9_005]
    history = store.with_history(
        spark.createDataFrame([(item_id,) for item_id in ids], "id long"),
        "items",
        ["id"],
    )
    assert sorted(row.id for row in history.collect()) == sorted(ids * 2)
    history.explain("formatted")
    assert (
        "And(GreaterThanOrEqual(id,9000),LessThanOrEqual(id,9005))"
        in capsys.readouterr().out
    )
    assert store.with_history(spark.range(0), "items", ["id"]).isEmpty()


def test_write_files_prevents_path_traversal(spark, tmp_path):
    targets = [
        ("a", "plain é.md"),
        ("../..", "up.md"),
        ("a", "../../up.md"),
        ("a", ".."),
        ("", "ç" * 400 + ".md"),
    ]
    files = spark.createDataFrame(
        [(*target, "x") for target in targets], ["folder", "name", "content"]
    )
    write_files(files, f"{tmp_path}/b/c")
    written = [path for path in tmp_path.rglob("*") if path.is_file()]
    assert len(written) == len(targets) and all(
        path.is_relative_to(tmp_path / "b/c") for path in written
    )
    assert (tmp_path / "b/c/a/plain é.md").read_text() == "x"


@pytest.mark.parametrize(
    "uri, path",
    [
        ("file:/data/a#b?.csv", "/data/a#b?.csv"),
        ("hdfs://namenode:8020/data", "/data"),
        ("s3a://bucket/data", "bucket/data"),
    ],
)
def test_converts_hadoop_uri_to_filesystem_path(uri, path):
    assert get_filesystem_path(uri) == path
