"""Tests for the CLI and for the job listings in its output and the documentation."""

from pathlib import Path

import pytest

from tests.support import assert_rows_equal, create_df, line, write_input_tables
from tillroll import catalog, cli
from tillroll.sources.table import Table


@pytest.fixture
def tillroll(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command in the test Spark session and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)

    def run_cli(*args: str) -> str:
        cli.main(args)
        return capsys.readouterr().out

    return run_cli


def test_every_job_is_listed_and_documented(tillroll):
    listed_jobs = {
        row.split()[1] for row in tillroll("list").splitlines() if row[0] != " "
    }
    assert listed_jobs == {*catalog.get_jobs(), *catalog.get_streaming_jobs()}
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [name for name in sorted(listed_jobs) if f"`{name}`" not in jobs_doc] == []


def test_run_accepts_parameters_and_saves_result(spark, tillroll, tmp_path, out_dir):
    headers = [("o1", "north", "2023-1-1"), ("o2", "north", "2023-1-1")]
    lines = [line("o1", 1, "123", 1), line("o2", 1, "456", 1)]
    data_dir = write_input_tables(
        tmp_path / "data", order_headers=headers, order_lines=lines
    )
    tillroll(
        "run", "orders_with_item", data_dir, "--set", "item_id=123", "--save", out_dir
    )
    assert_rows_equal(spark.read.parquet(out_dir), headers[:1])


def test_follow_runs_before_any_input_files_arrive(tillroll, tmp_path, out_dir):
    output = tillroll(
        "follow", "count_daily_orders", str(tmp_path / "inbox"), "--out", out_dir
    )
    assert "|date_id|orders|" in output


def test_compact_prints_obsolete_directories(spark, tillroll, out_dir):
    table = Table(spark, out_dir).replace(create_df(spark, [(1,), (2,)], "id int"))
    assert tillroll("compact", out_dir).split() == table.paths


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["run", "no_such_job", "data"], "nothing to run"),
        (["run", "top_orders", "data", "--set", "size=3"], "it takes: count"),
        (["run", "top_orders", "data", "--set", "count=many"], "needs a JSON value"),
        (
            ["follow", "total_period_sales", "inbox", "--out", "out"],
            "needs --set data_dir",
        ),
    ],
)
def test_reports_invalid_arguments_before_starting_spark(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        cli.main(arguments)
    assert complaint in capsys.readouterr().err
