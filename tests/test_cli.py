"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

from bookdepth.__main__ import available, main


def test_runs_a_job_and_writes_parquet(spark, data_root, tmp_path):
    out = str(tmp_path / "imbalance")
    assert main(["windowed_imbalance", f"{data_root}/sf0.001", out]) == 0
    assert spark.read.parquet(out).count() == available()["windowed_imbalance"](spark, f"{data_root}/sf0.001").count()
