"""The command-line runner lists and runs jobs."""

from __future__ import annotations

from revlens.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "total_revenue_by_region" in out and "incremental_batch_load" in out
    assert len(available_jobs()) >= 78


def test_runs_a_job_into_a_folder(spark, sf001, tmp_path):
    out = str(tmp_path / "regions")
    assert main(["total_revenue_by_region", sf001, "--out", out, "--master", "local[2]"]) == 0
    assert spark.read.parquet(out).count() > 0
