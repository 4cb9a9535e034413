"""Tests for the command-line interface."""

import pytest

from menagerie import cli
from menagerie.jobs import JOBS
from tests.support import assert_matches_sql


@pytest.fixture(autouse=True)
def use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "open_session", lambda master: spark)


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.partition(":")[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_run_writes_output_and_retains_work_tables(spark, small_sample, tmp_path):
    output_dir = tmp_path / "output"
    work_dir = tmp_path / "work"
    cli.main(
        [
            "run",
            "merge_new_moves",
            small_sample,
            "--work-dir",
            str(work_dir),
            "--output",
            str(output_dir),
        ]
    )
    assert_matches_sql(
        "merge_new_moves", spark.read.parquet(str(output_dir)), small_sample
    )
    assert (work_dir / "creatures_moves" / "batch_id=0").is_dir()


def test_run_rejects_work_dir_for_stateless_job(small_sample, capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "types_statistics", small_sample, "--work-dir", "unused"])
    assert "stores nothing" in capsys.readouterr().err
