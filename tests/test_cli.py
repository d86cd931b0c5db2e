"""Tests for the command-line interface."""

import json
import re
from pathlib import Path

import pytest

from tests.odd_tables import HEADER, to_csv_text, samples_to_records
from tests.support import write_rows
from variantry.cli import main, get_builtin_queries
from variantry.plans.register_jobs import latest_results, read_current_rows
from variantry.sources.experiment_log import read_log
from variantry.sources.store import Store
from variantry.streaming import observations


def narrator():
    # Test stub for a language model.
    return "A model's words on: {:.9}".format


@pytest.fixture
def input_dir(tmp_path):
    (tmp_path / "in").mkdir()
    records = samples_to_records({"A": [11, 14, 19, 23, 30], "B": [1, 2, 4, 12, 13]})
    (tmp_path / "in/ensaio.csv").write_text(
        to_csv_text([HEADER, *records]), encoding="utf-8"
    )
    (tmp_path / "in/notes.txt").touch()
    return str(tmp_path / "in")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "out"))


def test_all_queries_are_listed_and_documented_in_readme(capsys):
    assert main(["list"]) == 0
    query_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    assert (
        query_names == list(get_builtin_queries())
        and "decide_experiments" in query_names
    )
    assert set(query_names) <= set(re.findall(r"`(\w+)`", readme))


def test_narrator_output_is_written_to_report_and_log(
    input_dir, store, tmp_path, capsys
):
    assert (
        main(["folder", input_dir, store.folder, "--narrator", f"{__name__}:narrator"])
        == 0
    )
    assert "unsupported_format" in capsys.readouterr().out
    assert read_log(store).first().description == "A model's words on: Summarise"
    assert (
        (tmp_path / "out/reports/ensaio_report.md")
        .read_text(encoding="utf-8")
        .endswith("on: Summarise\n")
    )


def test_ingest_and_merge_commands_load_files(input_dir, store):
    assert (
        main(["ingest", input_dir, store.folder])
        == main(["merge", input_dir, store.folder])
        == 0
    )
    assert (
        store.read("canonical_rows").count() == read_current_rows(store).count() == 10
    )


def test_register_command_loads_log(odd, store):
    assert main(["register", odd.folder, store.folder]) == 0
    assert latest_results(store).count() == 4


def test_tables_command_analyzes_single_experiment(odd, store):
    assert (
        main(
            [
                "tables",
                odd.folder,
                store.folder,
                "--experiment",
                "1",
                "--partner",
                "Mine",
            ]
        )
        == 0
    )
    assert [row.partner for row in read_log(store).collect()] == ["Mine"]


def test_request_command_resolves_experiment_by_path(odd, store, capsys):
    assert (
        main(
            [
                "request",
                odd.folder,
                store.folder,
                "1",
                "input/cupom_01_parceiroA.csv",
                "--name",
                "My Test",
            ]
        )
        == 0
    )
    response = json.loads(capsys.readouterr().out)
    assert (
        response["experiment_id"],
        response["partner"],
        response["report_file"],
    ) == (1, "Parceiroa", "my_test_report.md")


def test_run_command_writes_query_result_and_side_outputs(odd, store):
    assert main(["run", "quarantine_bad_rows", odd.folder, store.folder]) == 0
    assert (
        store.read("quarantine_bad_rows").count()
        == store.read("quarantined_rows").count()
        > 0
    )


@pytest.mark.parametrize(
    "stream, table, key, current",
    [
        ("decisions", "variant_days", "experiment_id", observations.current_decisions),
    ],
)
def test_stream_command_processes_available_data(
    odd, store, tmp_path, stream, table, key, current
):
    (tmp_path / "feed").mkdir()
    write_rows(tmp_path / "feed/all.parquet", table, odd.rows(table))
    assert (
        main(
            [
                "stream",
                stream,
                str(tmp_path / "feed"),
                store.folder,
                "--tables",
                odd.folder,
            ]
        )
        == 0
    )
    assert current(store).count() == len({row[key] for row in odd.rows(table)})


@pytest.mark.parametrize(
    "arguments, exit_code, complaint",
    [
        (["folder", "absent", "out"], 1, "No such file or folder"),
        (["folder", "in", "out", "--alpha", "5"], 2, "between 0 and 1"),
        (["stream", "sessions", "in", "out"], 2, "needs --tables"),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    spark, capsys, arguments, exit_code, complaint
):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == exit_code and complaint in capsys.readouterr().err
