"""End-to-end tests for batch jobs: return values, written output and rerun behavior."""

import json
import random
import re
from collections import Counter
from urllib.parse import unquote
from xml.etree import ElementTree

import pytest

from tests.brute_force import experiments as statistics
from tests.brute_force import files as brute
from tests.brute_force.sessions import catalog_entries_by_name, followed, replayed
from tests.odd_tables import HEADER, START_TIME, to_csv_text, samples_to_records
from tests.support import assert_rows_equal, collect, write_csv_files, group_rows
from variantry.cli import main
from variantry.operators.ingestion import parse_files
from variantry.operators.reporting.charts import PLOT_WIDTH
from variantry.plans import catalog_jobs, folder_jobs, register_jobs
from variantry.queries import jobs
from variantry.queries.files import LOGGED_RUNS_SQL
from variantry.queries.quality import VALIDATION_FINDINGS_SQL
from variantry.sources.experiment_log import read_log
from variantry.sources.store import Store
from variantry.sources.tables import SCHEMAS, read_table

# Jobs are slow and share steps, so run the edge-case tables only once, using the large-input code paths.
parametrize_tables = pytest.mark.parametrize(
    "tables", ["sample", "odd-as-if-huge"], indirect=True
)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def filter_analyzed(outcomes):
    return [outcome for outcome in outcomes if outcome["status"] == "analyzed"]


def report_path(entry):
    return f"reports/folder_id={entry['folder_id']}/{entry['report_file']}"


def embedded_images(report):
    links = re.findall(
        r"(?m)^!\[[^]]+\]\(([^\s()]+)\)$", report.read_text(encoding="utf-8")
    )
    return [report.parent / unquote(link) for link in links]


def read_and_check_reports(folder):
    """Return report text keyed by relative path, asserting that each `*_report.md` embeds four existing PNGs."""
    paths = list(folder.glob("reports/*/*.md"))
    for path in (path for path in paths if path.name.endswith("_report.md")):
        assert [image.read_bytes()[1:4] for image in embedded_images(path)] == [
            b"PNG"
        ] * 4
    return {
        str(path.relative_to(folder)): path.read_text(encoding="utf-8")
        for path in paths
    }


def count_logged_names(store):
    return Counter(row.experiment_name for row in read_log(store).collect())


def test_analyze_entry_matches_catalog_result_with_custom_name(spark, odd, store):
    catalog, rows = (
        read_table(spark, odd.folder, name)
        for name in ("experiment_catalog", "experiment_rows")
    )
    outcome = catalog_jobs.analyze_entry(
        catalog, rows, store.folder, 3, experiment_name="Mine"
    )
    columns = [
        "experiment_name",
        "partner",
        "recommendation",
        "winning_variant",
        "p_value",
        "effect_d",
    ]
    assert_rows_equal(
        outcome.select(columns),
        [brute.catalog_outcomes(odd)[3] | {"experiment_name": "Mine"}],
    )


@parametrize_tables
def test_charts_show_every_variant_to_scale(spark, tables, tmp_path):
    outcomes = brute.catalog_outcomes(tables)
    images = collect(jobs.publish_charts(spark, tables.folder, str(tmp_path)))
    assert len(images) == len(set(map(report_path, filter_analyzed(outcomes.values()))))
    for image in images:
        path = (
            tmp_path
            / f"reports/folder_id={image['folder_id']}/plots/{image['chart_file']}"
        )
        assert path.read_text(encoding="utf-8") == image["svg"]
        root = ElementTree.fromstring(image["svg"])
        totals = {
            name: sum(sample)
            for name, sample in outcomes[image["experiment_id"]]["variants"].items()
        }
        bars = root.findall("{*}g")
        span = max(0, *totals.values()) - min(0, *totals.values())
        assert len(bars) == 4 * len(totals)
        for bar, (name, total) in zip(bars, totals.items()):
            start_x, end_x = map(
                int,
                re.match(r"M(\S+) .*?Q(\S+)", bar.find("{*}path").get("d")).groups(),
            )
            assert [text.text for text in bar.findall("{*}text")] == [
                name,
                f"R$ {total:,}",
            ]
            assert end_x - start_x == pytest.approx(
                PLOT_WIDTH * total / (span or 1), abs=1
            )
        positions = [
            (int(text.get("x")), int(text.get("y")))
            for text in root.findall(".//{*}text")
        ]
        assert len(set(positions)) == len(positions)
        assert all(
            0 < x < int(root.get("width")) and 0 < y < int(root.get("height"))
            for x, y in positions
        )


def expected_answers(tables):
    entries = catalog_entries_by_name(tables)
    outcomes = brute.catalog_outcomes(tables)
    null_fields = dict.fromkeys(
        [
            "experiment_name",
            "partner",
            "report_file",
            "recommendation",
            "winning_variant",
            "confidence",
        ]
    )
    for request_id, [request, *_] in group_rows(
        tables.rows("analysis_requests"), "request_id"
    ).items():
        path = request["dataset_path"]
        entry = entries.get((request["folder_id"], path and path.split("/")[-1]))
        if not entry or entry["added_at"] > request["requested_at"]:
            response = null_fields | {"experiment_id": None, "status": "not_found"}
        elif not entry["file_name"].lower().endswith(".csv"):
            response = entry | null_fields | {"status": "unsupported_format"}
        elif outcomes[entry["experiment_id"]]["status"] == "invalid":
            response = entry | null_fields | {"status": "invalid"}
        else:
            labels = brute.build_labels(
                entry["file_name"], request["experiment_name"], request["partner"]
            )
            response = outcomes[entry["experiment_id"]] | labels | {"status": "success"}
        yield response | {"request_id": request_id}


def expected_model_turns(tables):
    outcomes = brute.catalog_outcomes(tables)
    no_run = dict.fromkeys(["status", "recommendation", "winning_variant"])
    return [
        outcomes.get(turn["experiment_id"], no_run) | turn for turn in followed(tables)
    ]


@parametrize_tables
def test_analyze_folder(spark, tables, tmp_path, store):
    write_csv_files(tmp_path / "in", tables.rows("csv_files"))
    outcomes = folder_jobs.analyze_folder(spark, str(tmp_path / "in"), store.folder)
    latest_files = [
        versions[-1] for versions in brute.versions_by_name(brute.file_outcomes(tables))
    ]
    expected = [file | brute.build_labels(file["file_name"]) for file in latest_files]
    assert_rows_equal(
        outcomes.select(
            "file_id",
            "folder_id",
            "file_name",
            "status",
            "n_variants",
            "period_days",
            "significant",
            "recommendation",
            "winning_variant",
            "confidence",
        ),
        expected,
    )

    rejected = store.read("refused_files")
    unusable = [file for file in expected if file["status"] != "analyzed"]
    assert_rows_equal(rejected.select("file_id", "status", "absent_columns"), unusable)
    assert rejected.filter(
        "status = 'invalid' AND nvl(array_size(errors), 0) = 0"
    ).isEmpty()
    assert read_and_check_reports(tmp_path).keys() == set(
        map(report_path, filter_analyzed(expected))
    )
    assert count_logged_names(store) == Counter(
        file["experiment_name"] for file in filter_analyzed(expected)
    )


def test_cli_analyzes_single_file(spark, tmp_path, capsys):
    samples = {"A": [11, 14, 19, 23, 30], "B": [1, 2, 4, 12, 13]}
    (tmp_path / "ensaio_parceiroA.csv").write_text(
        to_csv_text([HEADER, *samples_to_records(samples)]), encoding="utf-8"
    )
    (tmp_path / "lone.csv").write_text(
        to_csv_text([HEADER, *samples_to_records({"A": [1]})]), encoding="utf-8"
    )

    def run_cli(name, *options):
        exit_code = main(
            ["file", str(tmp_path / name), str(tmp_path / "out"), *options]
        )
        return exit_code, json.loads(capsys.readouterr().out)

    exit_code, document = run_cli(
        "ensaio_parceiroA.csv",
        "--name",
        "My Test",
        "--alpha",
        "0.01",
        "--confidence",
        "0.9",
    )
    assert (exit_code, document["experiment_name"], document["partner"]) == (
        0,
        "My Test",
        "Parceiroa",
    )
    assert statistics.decision(samples)["recommendation"] == "scale_treatment"
    assert document["recommendation"] == "collect_more_data"
    assert (
        document["statistics"]["primary_test"]["ci_lower"]
        == statistics.interval(*samples.values(), 0.9)["ci_lower"]
    )
    assert "90% interval" in (
        tmp_path / "out" / document["output_files"]["report"]
    ).read_text(encoding="utf-8")
    assert run_cli("lone.csv") == (
        1,
        {"status": "invalid", "reasons": ["too_few_groups"]},
    )
    assert run_cli("absent.csv") == (1, {"status": "not_found", "reasons": []})


def build_overlapping_batches(spark, tables, name):
    """Split the table into three random batches, plus a fourth that duplicates half of the rows."""
    rows = random.Random(3).sample(tables.rows(name), len(tables.rows(name)))
    return [
        spark.createDataFrame(batch, SCHEMAS[name])
        for batch in (rows[0::3], rows[1::3], rows[2::3], rows[::2])
    ]


@parametrize_tables
def test_merge_deliveries_is_order_independent(spark, tables, store):
    for files in build_overlapping_batches(spark, tables, "csv_files"):
        register_jobs.merge_deliveries(parse_files(files), store.folder)
    expected = list(brute.merged_register(tables))
    assert_rows_equal(register_jobs.read_file_registry(store), expected)
    current_rows = [
        file | row for file in expected for row in brute.canonical_rows(file)
    ]
    assert_rows_equal(register_jobs.read_current_rows(store), current_rows)


def test_merge_reads_only_loads_with_redelivered_files(spark, tmp_path, store):
    def merge(file_id, name, sample):
        file = (
            file_id,
            1,
            name,
            START_TIME,
            to_csv_text([HEADER, *samples_to_records({"A": sample})]),
        )
        register_jobs.merge_deliveries(
            parse_files(spark.createDataFrame([file], SCHEMAS["csv_files"])),
            store.folder,
        )

    merge(1, "other.csv", [9])
    # Corrupt the first load's row files so that any attempt to read them fails.
    for part_file in tmp_path.glob("tables/*/file_rows/*.parquet"):
        part_file.write_bytes(b"spoilt")
    merge(2, "again.csv", [1, 2])
    merge(3, "again.csv", [1, 5, 6])
    entry = (
        register_jobs.read_file_registry(store)
        .filter("file_name = 'again.csv'")
        .first()
    )
    assert (entry.file_id, entry.n_added, entry.n_removed) == (3, 2, 1)


@parametrize_tables
def test_log_upsert_is_order_independent(spark, tables, store):
    for log in build_overlapping_batches(spark, tables, "experiment_log"):
        register_jobs.read_latest_results(log, store.folder)
    order_by = "logged_at, decision NULLS FIRST, winning_variant NULLS FIRST"
    runs = tables.sql(f"WITH {LOGGED_RUNS_SQL} FROM runs ORDER BY {order_by}")
    assert_rows_equal(
        register_jobs.latest_results(store),
        [
            experiment_runs[-1]
            | {
                "first_logged_at": experiment_runs[0]["logged_at"],
                "n_runs": len(experiment_runs),
            }
            for experiment_runs in group_rows(runs, "experiment_name").values()
        ],
    )
    n_distinct = len(tables.sql("SELECT DISTINCT * FROM experiment_log"))
    assert store.read("quarantined_log_rows").count() == n_distinct - len(runs)
