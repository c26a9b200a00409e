"""Tests for publishing reports, resuming runs and the CLI."""

import shutil

import pytest

from tests.datasets import WORKED_EXAMPLE
from tests.support import append_file, collect_sorted_rows
from tillroll import SourceError
from tillroll.cli import main
from tillroll.loyalty.membership import member_ledger
from tillroll.orders.volume import pizza_count
from tillroll.plans import reports
from tillroll.plans.jobs import JOBS
from tillroll.plans.manifest import ManifestEntry, Manifest

OUTPUT_NAME_BY_JOB = {
    job: name for report in reports.REPORTS for name, job in report.results.items()
}


@pytest.mark.parametrize("job", [reports.loyalty_report, reports.run_all_reports])
def test_missing_table_fails_before_any_write(spark, tmp_path, job):
    for name in WORKED_EXAMPLE.keys() - {"members"}:
        append_file(tmp_path, name, WORKED_EXAMPLE[name])
    with pytest.raises(SourceError, match="members"):
        job(spark, tmp_path, tmp_path / "output")
    assert not (tmp_path / "output").exists()


def test_only_latest_run_can_be_resumed(spark, tmp_path):
    entry = ManifestEntry("result", "report", 3)
    (tmp_path / "result").mkdir()
    (tmp_path / "result" / "_SUCCESS").touch()
    Manifest(spark, str(tmp_path), "monday").record(entry)
    assert Manifest(spark, str(tmp_path), "monday").finished("result") == entry
    assert Manifest(spark, str(tmp_path), "tuesday").finished("result") is None
    assert Manifest(spark, str(tmp_path), "monday").finished("result") is None


def test_cli_passes_options_and_writes_output(spark, worked_example, tmp_path, capsys):
    assert (
        main(
            [
                "top-item",
                "--input",
                worked_example,
                "--output",
                str(tmp_path),
                "--k",
                "2",
            ]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "top_item"))) == [
        ("gyoza", 4),
        ("udon", 5),
    ]
    assert "udon" in capsys.readouterr().out


def test_cli_runs_streaming_job(spark, worked_example, tmp_path, capsys):
    args = [
        "--input",
        worked_example,
        "--output",
        str(tmp_path),
        "--files-per-batch",
        "1",
    ]
    assert main(["stream-loyalty-points", *args]) == 0
    assert "670.00" in capsys.readouterr().out


def test_cli_reports_invalid_source(spark, tmp_path, capsys):
    assert (
        main(["run-all-reports", "--input", str(tmp_path), "--output", str(tmp_path)])
        == 1
    )
    assert "table menu is missing" in capsys.readouterr().err


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name.replace("_", "-") in help_text for name in JOBS)
