"""Test the CLI with synthetic input files."""

import pytest

from gateclock.cli import main
from tests.builders import write_files


@pytest.fixture
def folder(tmp_path):
    lines = ["FlightDate,Origin,ArrDelay", "2013-01-01,AAA,12", "2013-01-02,BBB,NA"]
    return write_files(tmp_path / "in", {"a.csv": lines})


@pytest.mark.parametrize(
    ("arguments", "shown"),
    [
        ("dashboard {folder} --day 2013-01-01", "avg_arr_delay"),
        ("search {folder} --origin aaa", "Matching flights: 1"),
        ("search {folder} --flight-number 7", "No flight matches"),
        ("dashboard {folder} --origin bbb", "2013-01-02"),
        ("convert {folder}", "arrdelay"),
        ("audit {folder}", "missing_columns"),
        ("load {folder} --store {store}", "New files: 1"),
        ("load-strictly {folder} --store {store}", "not_a_number"),
        ("watch {folder} --store {store}", "2013-01-02"),
        ("list", "top_delayed_routes"),
    ],
)
def test_commands_print_expected_output(spark, folder, store, capsys, arguments, shown):
    assert main(arguments.format(folder=folder, store=store.root).split(), spark) == 0
    assert shown in capsys.readouterr().out


def test_run_writes_query_result_as_parquet(spark, sample_dir, tmp_path):
    assert (
        main(["run", sample_dir, "delay_causes", "--out", str(tmp_path / "out")], spark)
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 5


def test_store_option_is_only_accepted_for_queries_that_write_tables(
    spark, sample_dir, store
):
    assert (
        main(["run", sample_dir, "stream_kpi_summary", "--store", store.root], spark)
        == 0
    )
    assert main(["run", sample_dir, "kpi_summary", "--store", store.root], spark) == 1
    assert store.versions() == [0, 1]


def test_missing_directory_prints_error_and_returns_nonzero_exit_code(
    spark, tmp_path, capsys
):
    assert main(["dashboard", str(tmp_path / "nowhere")], spark) == 1
    assert "There is no folder at" in capsys.readouterr().err
