"""Tests that driver and Python worker memory usage stays bounded as the input grows."""

import os
import re
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from variantry.functions.headers import canonical_names
from variantry.operators.reporting.images import bar_chart_image, draw_bar_chart
from variantry.operators.statistics.bootstrap import per_buyer_intervals
from variantry.operators.statistics.samples import Samples
from variantry.plans.folder_jobs import ingest_folder
from variantry.plans.request_jobs import run_chat_sessions
from variantry.queries import jobs
from variantry.scaling.hot_keys import task_count
from variantry.sources.store import Load
from variantry.sources.task_files import write_files

MB = 1 << 20


def test_rendered_charts_are_not_broadcast(spark, odd, tmp_path, monkeypatch, capsys):
    original_write = Load.write

    def explain_and_write(load, name, table):
        table.explain()
        return original_write(load, name, table)

    monkeypatch.setattr(Load, "write", explain_and_write)
    assert not jobs.publish_charts(spark, odd.folder, str(tmp_path)).isEmpty()
    assert re.search(r"\w+Join", capsys.readouterr().out)[0] == "SortMergeJoin"


def test_publish_charts_does_not_collect_tables_to_driver(
    spark, odd, tmp_path, monkeypatch, capsys
):
    df_class = type(spark.range(0))
    get_writer = df_class.write.fget
    monkeypatch.setattr(
        df_class, "write", property(lambda df: df.explain() or get_writer(df))
    )
    images = jobs.publish_charts(spark, odd.folder, str(tmp_path))
    assert images.count() == len(list(tmp_path.glob("reports/*/plots/*.svg"))) > 0
    plans = capsys.readouterr().out
    assert "LeftSemi" in plans and "Broadcast" not in plans


@pytest.fixture
def traced(spark, monkeypatch, request):
    """Run an action (one Python task at a time) and return its result and the peak worker memory in bytes."""
    # A distinct environment gets dedicated Python workers: here, the two that a single task can chain.
    monkeypatch.setitem(spark.sparkContext.environment, "WORKERS_OF", request.node.name)

    def probe_workers(probe):
        def run_probe(batches):
            for batch in batches:
                yield pa.RecordBatch.from_pylist(
                    [*batch.to_pylist(), {"pid": os.getpid(), "answer": probe()}]
                )

        seed_df = spark.range(1, numPartitions=1).selectExpr(
            "id AS pid", "id AS answer"
        )
        schema = "pid long, answer long"
        return dict(
            seed_df.mapInArrow(run_probe, schema)
            .mapInArrow(run_probe, schema)
            .collect()[1:]
        )

    def run(action):
        # The first probe warms up the workers so that their imports are not traced.
        workers = probe_workers(os.getpid)
        probe_workers(tracemalloc.start)
        result = action()
        peaks = probe_workers(lambda: tracemalloc.get_traced_memory()[1])
        assert peaks.keys() == workers.keys()
        return result, max(peaks.values())

    return run


def test_write_files_memory_is_bounded(spark, tmp_path, traced):
    files = spark.range(600, numPartitions=1).selectExpr(
        "string(id % 7) AS folder",
        "string(id) AS name",
        "rpad(id, 50000, '.') AS content",
    )
    _, peak = traced(lambda: write_files(files, str(tmp_path), spread=False))
    assert all(
        (tmp_path / f"{n % 7}/{n}").read_text() == str(n).ljust(50_000, ".")
        for n in range(600)
    )
    assert peak < 6 * MB


def test_chart_rendering_memory_is_bounded(spark, traced):
    names = ["control", "richer", "richest"]
    amounts = [3.0, -1.0, 2.0]
    image = bar_chart_image(
        F.col("id").cast("string"), F.lit(names), F.lit(amounts), F.lit(names)
    )
    images, peak = traced(
        lambda: dict(spark.range(5050, numPartitions=1).select("id", image).collect())
    )
    assert len(set(images.values())) == 5050
    assert all(
        images[n] == draw_bar_chart(str(n), names, amounts, names)
        for n in (0, 99, 100, 5049)
    )
    assert peak < 6 * MB


def test_charts_are_rendered_and_written_in_same_worker(
    spark, odd, tmp_path, monkeypatch, capsys
):
    df_class = type(spark.range(0))
    map_in_arrow = df_class.mapInArrow
    monkeypatch.setattr(
        df_class,
        "mapInArrow",
        lambda df, *args: df.explain() or map_in_arrow(df, *args),
    )
    jobs.export_results_json(spark, odd.folder, str(tmp_path))
    images = [path.read_bytes() for path in tmp_path.glob("reports/*/plots/*.png")]
    assert len(images) == 4 * len(list(tmp_path.glob("reports/*/*.md"))) > 0
    assert all(image.startswith(b"\x89PNG") for image in images)
    upstream_plans = capsys.readouterr().out
    assert "posexplode" in upstream_plans and "EvalPython" not in upstream_plans


def test_bootstrap_memory_is_bounded_with_many_variants(spark, monkeypatch, traced):
    monkeypatch.setattr(
        "variantry.operators.statistics.bootstrap.task_count", lambda _: 1
    )
    observations = spark.range(8 * 1250).selectExpr(
        "id DIV 8 AS experiment_id",
        "'A' AS user_group",
        "2L AS buyers",
        "id DIV 8 AS commission",
        "0L AS cashback",
    )
    intervals, peak = traced(
        lambda: per_buyer_intervals(Samples(observations)).collect()
    )
    bounds = {row.experiment_id: (row.ci_lower, row.ci_upper) for row in intervals}
    assert bounds == {n: (n / 2, n / 2) for n in range(1250)}
    assert peak < 6 * MB


def test_bootstrap_memory_is_bounded_with_many_rows(spark, monkeypatch, traced):
    monkeypatch.setattr(
        "variantry.operators.statistics.bootstrap.task_count", lambda _: 1
    )
    observations = spark.range(500_000).selectExpr(
        "id % 2 AS experiment_id",
        "'A' AS user_group",
        "id + 1 AS buyers",
        "(id + 1) * (id % 2 + 3) AS commission",
        "0L AS cashback",
    )
    intervals, peak = traced(
        lambda: per_buyer_intervals(Samples(observations), n_resamples=20).collect()
    )
    bounds = {
        row.experiment_id: (row.n_rows, row.ci_lower, row.ci_upper) for row in intervals
    }
    assert bounds == {0: (250_000, 3, 3), 1: (250_000, 4, 4)}
    assert peak < 6 * MB


def test_chat_session_reports_use_small_arrow_batches(spark, tmp_path, monkeypatch):
    # Synthetic sessions, with artificially long variant names to inflate the report size.
    sessions = spark.range(60).selectExpr(
        "id", "id AS folder_id", "timestamp_seconds(id) AS time"
    )
    catalog = sessions.selectExpr(
        "id AS experiment_id",
        "folder_id",
        "'ensaio.csv' AS file_name",
        "time AS added_at",
    )
    messages = sessions.selectExpr(
        "id AS message_id",
        "id AS session_id",
        "folder_id",
        "time + INTERVAL 1 DAY AS sent_at",
        "'user' AS speaker",
        "'analyze ensaio.csv' AS body",
    )
    rows = spark.range(120).selectExpr(
        "id AS row_id",
        "id DIV 2 AS experiment_id",
        "'2024-01-01' AS date_text",
        "rpad(id, 20000, 'x') AS user_group",
        "'Loja' AS partner",
        "'1' AS buyers",
        "'R$ ' || id AS commission",
        "'R$ 1' AS cashback",
        "'R$ 900' AS total_sales",
    )
    map_in_arrow, n_bytes, n_large_batches = type(rows).mapInArrow, *map(
        spark.sparkContext.accumulator, (0, 0)
    )

    def track_batch_size(batch):
        n_bytes.add(batch.nbytes)
        n_large_batches.add(int(batch.nbytes > 2 * MB))
        return batch

    def spy_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(track_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(rows), "mapInArrow", spy_map_in_arrow)
    runs = run_chat_sessions(messages, catalog, rows, str(tmp_path))
    assert (
        runs.filter("status = 'analyzed'").count()
        == len(list(tmp_path.glob("reports/*/*.md")))
        == 60
    )
    assert n_bytes.value > 10 * MB and n_large_batches.value == 0


def test_chat_session_charts_are_distributed_across_all_tasks(
    spark, tmp_path, monkeypatch
):
    # Synthetic sessions that request 60 of the 20,000 datasets.
    datasets = spark.range(20_000).selectExpr(
        "id", "id AS folder_id", "timestamp_seconds(id) AS time"
    )
    catalog = datasets.selectExpr(
        "id AS experiment_id",
        "folder_id",
        "'ensaio.csv' AS file_name",
        "time AS added_at",
    )
    messages = datasets.filter("id < 60").selectExpr(
        "id AS message_id",
        "id AS session_id",
        "folder_id",
        "time + INTERVAL 1 DAY AS sent_at",
        "'user' AS speaker",
        "'analyze ensaio.csv' AS body",
    )
    rows = spark.range(120).selectExpr(
        "id AS row_id",
        "id DIV 2 AS experiment_id",
        "'2024-01-01' AS date_text",
        "string(id) AS user_group",
        "'Loja' AS partner",
        "'1' AS buyers",
        "'R$ ' || id AS commission",
        "'R$ 1' AS cashback",
        "'R$ 900' AS total_sales",
    )
    map_in_arrow = type(rows).mapInArrow
    n_chart_tasks = spark.sparkContext.accumulator(0)

    def count_chart_tasks(batches):
        batches = list(batches)
        n_chart_tasks.add(
            int(
                any(
                    name.endswith(".png")
                    for batch in batches
                    for name in batch["name"].to_pylist()
                )
            )
        )
        return iter(batches)

    def spy_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(count_chart_tasks(batches)), schema
        )

    monkeypatch.setattr(type(rows), "mapInArrow", spy_map_in_arrow)
    run_chat_sessions(messages, catalog, rows, str(tmp_path))
    assert len(list(tmp_path.glob("reports/*/plots/*.png"))) == 4 * 60
    assert n_chart_tasks.value == task_count(spark)


def test_ingest_folder_memory_is_bounded(spark, tmp_path, monkeypatch, traced):
    monkeypatch.setattr("variantry.sources.csv_folders.task_count", lambda _: 1)
    header = "date,user_group,partner,buyers,commission,cashback,total_sales,note\n"
    (tmp_path / "in").mkdir()
    for n in range(350):
        (tmp_path / f"in/{n}.csv").write_text(
            header + f"2024-01-01,{n},Loja,1,R$ 2,R$ 1,R$ 9,{'x' * 5000}\n" * 10
        )
    rows, peak = traced(
        lambda: ingest_folder(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    )
    assert dict(rows.groupBy("user_group").count().collect()) == {
        str(n): 10 for n in range(350)
    }
    assert peak < 6 * MB


def test_header_normalization_memory_is_bounded(spark, traced):
    files = spark.range(5050, numPartitions=1)
    headers = F.expr("transform(sequence(1, 20), n -> concat('Região ', id, '/', n))")
    names, peak = traced(
        lambda: dict(files.select("id", canonical_names(headers)).collect())
    )
    assert names == {
        file_id: [f"regiao_{file_id}_{n}" for n in range(1, 21)]
        for file_id in range(5050)
    }
    assert peak < 6 * MB
