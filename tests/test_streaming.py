"""Streaming results match batch results regardless of row order or where the stream was interrupted."""

import os
import random
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from tests.brute_force import files as brute_files
from tests.brute_force.experiments import feed_decisions, net_revenue
from tests.facts import MISSING_MARKERS
from tests.odd_tables import HEADER, to_csv_text, samples_to_records
from tests.support import (
    assert_rows_equal,
    write_csv_files,
    group_rows,
    settings,
    write_rows,
)
from variantry.queries.quality import INVALID_ROWS_SQL
from variantry.queries.variants import VARIANT_METRICS_SQL
from variantry.sources import hadoop_paths
from variantry.sources.experiment_log import read_log
from variantry.sources.store import Store
from variantry.sources.tables import read_feed, read_table
from variantry.streaming import folder_watch, observations, text_rows
from variantry.streaming.sink import COMPACT_EVERY


@pytest.fixture
def feed(spark, odd, tmp_path, monkeypatch):
    """Stream a shuffled table in three micro-batches, injecting failures just before and just after a commit.

    Tables are compacted after the last batch; the injected failure prevents compaction after the second.
    """
    commit = hadoop_paths.touch

    def fail_before_commit(*_):
        raise InterruptedError

    def fail_after_commit(*args):
        commit(*args)
        raise InterruptedError

    def run_stream(table_name, start_stream):
        store = Store(spark, str(tmp_path / "out"))
        rows = random.Random(5).sample(odd.rows(table_name), len(odd.rows(table_name)))
        (tmp_path / "feed").mkdir()

        def process_available():
            start_stream(
                read_feed(spark, str(tmp_path / "feed"), table_name, files_per_batch=1),
                store,
            ).awaitTermination()

        write_rows(tmp_path / "feed/0.parquet", table_name, rows[0::3])
        process_available()
        for batch in (1, 2):
            write_rows(tmp_path / f"feed/{batch}.parquet", table_name, rows[batch::3])
        for failing_commit in (fail_before_commit, fail_after_commit):
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="InterruptedError"
            ):
                patch.setattr(hadoop_paths, "touch", failing_commit)
                process_available()
        process_available()
        return store

    with settings(spark, {COMPACT_EVERY: "1"}):
        yield run_stream


def test_streaming_metrics_match_batch(odd, feed):
    rows_by_variant = group_rows(
        odd.rows("variant_days"), "experiment_id", "user_group"
    )
    expected = [
        row | {"n_rows": len(rows_by_variant[row["experiment_id"], row["user_group"]])}
        for row in odd.sql(VARIANT_METRICS_SQL)
    ]
    assert_rows_equal(
        observations.read_current_metrics(
            feed("variant_days", observations.track_metrics)
        ),
        expected,
    )


def test_streaming_weekly_totals_match_batch(odd, feed):
    deduplicated_rows = {
        tuple((row | {"received_at": None}).values()): row
        for row in odd.rows("variant_days")
    }
    rows_with_week = [
        row
        | {
            "week_start": row["obs_date"].fromisocalendar(
                *row["obs_date"].isocalendar()[:2], 1
            )
        }
        for row in deduplicated_rows.values()
        if row["user_group"] is not None and row["obs_date"]
    ]
    expected = [
        rows[0]
        | {
            "n_observations": len(rows),
            "total_buyers": sum(row["buyers"] or 0 for row in rows),
            "total_net_revenue": sum(net_revenue(row) or 0 for row in rows),
        }
        for rows in group_rows(
            rows_with_week, "experiment_id", "user_group", "week_start"
        ).values()
    ]
    assert_rows_equal(
        observations.read_weekly_metrics(
            feed("variant_days", observations.track_weeks)
        ),
        expected,
    )


def test_streaming_decisions_match_batch(odd, feed):
    decisions_by_experiment = {
        row["experiment_id"]: row | {"status": "decided"} for row in feed_decisions(odd)
    }
    result_df = observations.current_decisions(
        feed("variant_days", observations.track_decisions)
    )
    waiting_row = dict.fromkeys(result_df.columns) | {"status": "waiting"}
    assert_rows_equal(
        result_df,
        [
            decisions_by_experiment.get(experiment_id, waiting_row)
            | {"experiment_id": experiment_id, "n_rows": len(rows)}
            for experiment_id, rows in group_rows(
                odd.rows("variant_days"), "experiment_id"
            ).items()
        ],
    )


def test_streaming_validation_matches_batch(odd, feed):
    invalid_rows_by_id = group_rows(odd.sql(INVALID_ROWS_SQL), "row_id")
    expected = []
    for experiment_id, rows in group_rows(
        odd.rows("experiment_rows"), "experiment_id"
    ).items():
        invalid_keys = sorted(
            (row["received_at"], row["row_id"])
            for row in rows
            if row["row_id"] in invalid_rows_by_id
        )
        groups, partners = (
            group_rows(rows, column).keys() - {None, *MISSING_MARKERS}
            for column in ("user_group", "partner")
        )
        expected.append(
            {
                "experiment_id": experiment_id,
                "n_rows": len(rows),
                "n_bad_rows": len(invalid_keys),
                "first_bad_row_id": invalid_keys[0][1] if invalid_keys else None,
                "n_groups": len(groups),
                "n_partners": len(partners),
                "is_valid": brute_files.is_valid(rows),
            }
        )
    store = feed("experiment_rows", text_rows.track_validity)
    assert_rows_equal(text_rows.read_current_validity(store), expected)
    expected_quarantined = [
        row | invalid_rows_by_id[row["row_id"]][0]
        for row in odd.rows("experiment_rows")
        if row["row_id"] in invalid_rows_by_id
    ]
    assert_rows_equal(
        store.read("quarantined_rows").drop("received_at", "load"), expected_quarantined
    )


def test_decision_stream_stores_counts_instead_of_rows(spark, tmp_path):
    store = Store(spark, str(tmp_path / "out"))
    row = {"experiment_id": 1, "commission": 5, "cashback": 1}
    (tmp_path / "feed").mkdir()
    for batch in range(2):
        rows = [row | {"user_group": name} for name in "AB" * 500]
        write_rows(tmp_path / f"feed/{batch}.parquet", "variant_days", rows)
    stream_df = read_feed(
        spark, str(tmp_path / "feed"), "variant_days", files_per_batch=1
    )
    with settings(spark, {COMPACT_EVERY: "1"}):
        observations.track_decisions(stream_df, store).awaitTermination()
    assert [row.n_rows for row in store.read("value_counts").collect()] == [1000, 1000]
    assert observations.current_decisions(store).first().n_rows == 2000


def test_watch_handles_out_of_order_deliveries(spark, odd, tmp_path):
    files = random.Random(5).sample(odd.rows("csv_files"), len(odd.rows("csv_files")))
    for batch in (files[0::2], files[1::2], []):
        write_csv_files(tmp_path / "in", batch)
        folder_watch.watch_folder(spark, str(tmp_path / "in"), str(tmp_path / "out"))

    store = Store(spark, str(tmp_path / "out"))
    expected = brute_files.watched_file_outcomes(odd)
    assert_rows_equal(folder_watch.read_delivery_results(store), expected)
    n_files = Counter(file["status"] == "analyzed" for file in expected)
    assert (read_log(store).count(), store.read("refused_files").count()) == (
        n_files[True],
        n_files[False],
    )


def test_overwritten_file_is_reprocessed_and_latest_valid_version_is_current(
    spark, tmp_path
):
    csv_path = tmp_path / "in/team/ensaio.csv"
    report_path = tmp_path / "out/reports/team/ensaio_report.md"
    csv_path.parent.mkdir(parents=True)

    def overwrite_and_analyze(winner, modified_at):
        csv_path.write_text(
            to_csv_text(
                [HEADER, *samples_to_records({winner: [5, 6], "other": [1, 2]})]
            ),
            encoding="utf-8",
        )
        os.utime(csv_path, (0, modified_at))
        folder_watch.watch_folder(spark, str(tmp_path / "in"), str(tmp_path / "out"))
        return report_path.read_text(encoding="utf-8")

    assert "**Winner:** first" in overwrite_and_analyze("first", 2000)
    assert "**Winner:** first" in overwrite_and_analyze("older", 1000)
    assert "**Winner:** newer" in overwrite_and_analyze("newer", 3000)
    results_df = folder_watch.read_delivery_results(
        Store(spark, str(tmp_path / "out"))
    ).select("winning_variant", "is_current")
    assert sorted(results_df.collect()) == [
        ("first", False),
        ("newer", True),
        ("older", False),
    ]


def test_file_overwritten_while_queued_is_analyzed_and_logged_once(spark, tmp_path):
    store = Store(spark, str(tmp_path / "out"))
    for winner in ("first", "second"):
        for folder in (tmp_path / "in/team", tmp_path / "in/file_id=7"):
            folder.mkdir(parents=True, exist_ok=True)
            (folder / "a.csv").write_text(
                to_csv_text([HEADER, *samples_to_records({winner: [5], "z": [1]})]),
                encoding="utf-8",
            )
        folder_watch.enqueue_new_deliveries(str(tmp_path / "in"), store)
    folder_watch.track_deliveries(store).awaitTermination()
    for df in (folder_watch.read_delivery_results(store), read_log(store)):
        assert [row.winning_variant for row in df.collect()] == ["second", "second"]


def test_running_watch_processes_newly_arrived_file(spark, tmp_path):
    def wait_for(condition):
        deadline = time.monotonic() + 120
        while not condition():
            assert time.monotonic() < deadline
            time.sleep(0.2)

    (tmp_path / "in").mkdir()
    (tmp_path / "late.csv").write_text(
        to_csv_text([HEADER, *samples_to_records({"A": [5], "B": [1]})]),
        encoding="utf-8",
    )
    store = Store(spark, str(tmp_path / "out"))
    with ThreadPoolExecutor(1) as pool:
        watch_future = pool.submit(
            folder_watch.watch_folder,
            spark,
            str(tmp_path / "in"),
            store.folder,
            every_seconds=1,
        )
        try:
            wait_for(lambda: spark.streams.active)
            os.link(tmp_path / "late.csv", tmp_path / "in/late.csv")
            wait_for(lambda: store.has_load("batch1"))
        finally:
            for query in spark.streams.active:
                query.stop()
    assert watch_future.result() is None
    assert [
        row.winning_variant
        for row in folder_watch.read_delivery_results(store).collect()
    ] == ["A"]
