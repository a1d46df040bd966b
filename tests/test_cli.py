"""The command line runs a job and writes its rows."""

from __future__ import annotations

import os

from paperlake.__main__ import JOBS, main


def test_cli_runs_a_job(spark, sf0001, workdir):
    out = os.path.join(workdir, "rows")
    assert main(["run", "month_volume", "--data-dir", sf0001, "--out", out]) == 0
    rows = spark.read.parquet(out)
    assert rows.columns == ["month", "files", "documents", "bytes", "tokens"]
    assert rows.count() > 0
    assert "featurize_corpus" in JOBS
