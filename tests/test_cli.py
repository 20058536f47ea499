"""Tests for the command-line interface. All feed pages and files are synthetic."""

import json

import pytest
from pyspark.errors import PySparkException

from hopstrata.cli import main
from hopstrata.quality.monitors import run_health
from tests.support import assert_same_rows, make_feed_record


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(command, *args):
        exit_code = main([command, str(tmp_path / "lake"), *map(str, args)])
        return exit_code, capsys.readouterr().out

    return run_command


def test_failed_refresh_recovers_on_rerun(run, lake, tmp_path):
    options = ("--pages", 2, "--attempts", 1, "--date", "2024-03-01")
    refresh_args = ("refresh", tmp_path.as_uri() + "/{page}.json", *options)
    page_body = json.dumps([make_feed_record(id="a", brewery_type="micro")])

    (tmp_path / "1.json").write_text(page_body)
    assert run(*refresh_args) == (1, "bronze failed, silver not_run, gold not_run\n")
    (tmp_path / "2.json").write_text(page_body)
    assert run(*refresh_args) == (0, "bronze written, silver written, gold written\n")
    (tmp_path / "2.json").write_text("gone")
    assert run(*refresh_args) == (0, "bronze skipped, silver skipped, gold written\n")

    health_df = run_health(lake.responses.read()).select(
        "run_no", "requests", "lost_pages"
    )
    assert_same_rows(health_df, [(1, 2, 1), (2, 2, 0)])
    exit_code, output = run("show", "by_type", "--date", "2024-03-01")
    assert exit_code == 0 and "|micro|2|100.0|" in output.replace(" ", "")
    assert run("resume") == (0, "2024-03-01 kept\n")
    assert run("backfill") == (0, "")


def test_load_json_skips_already_loaded_dates(run, tmp_path):
    for filename in ("feed_2024-03-01.json", "feed_2024-03-04.json"):
        (tmp_path / filename).write_text(
            json.dumps([make_feed_record(id="a")], indent=4)
        )
    for status in ("written", "skipped"):
        expected_output = f"2024-03-01 {status}\n2024-03-04 {status}\n"
        assert run("load-json", tmp_path / "*.json") == (0, expected_output)
    assert run("show", "by_city", "--date", "2024-03-04")[0] == 0


def test_undated_file_requires_date_option(run, tmp_path):
    (tmp_path / "list.csv").write_text("name,id\nAlder,a\n")
    with pytest.raises(PySparkException, match="No date in the path"):
        run("load-csv", tmp_path / "*.csv")
    assert run("load-csv", tmp_path / "*.csv", "--date=2024-03-01") == (
        0,
        "2024-03-01 written\n",
    )
    assert run("show", "by_city", "--date", "2024-03-01")[0] == 0


def test_refresh_rejects_partial_feed(run, lake, tmp_path):
    refresh_args = ("refresh", tmp_path.as_uri() + "/{page}.json", "--connections", 2)
    for page in (1, 2, 3):
        (tmp_path / f"{page}.json").write_text(
            json.dumps([make_feed_record(id=str(page))])
        )
    assert run(*refresh_args, "--pages", 1) == (
        1,
        "bronze failed, silver not_run, gold not_run\n",
    )
    assert run(*refresh_args) == (0, "bronze written, silver written, gold written\n")
    assert_same_rows(lake.silver.read().select("id"), [("1",), ("2",), ("3",)])


def test_empty_file_fails_date_load_and_logs_filename(run, tmp_path, caplog):
    (tmp_path / "a.json").write_text(json.dumps([make_feed_record(id="a")]))
    (tmp_path / "b.json").touch()
    assert run("load-json", tmp_path / "*.json", "--date=2024-03-01") == (
        1,
        "2024-03-01 failed\n",
    )
    assert "b.json is not a whole JSON array" in caplog.text
