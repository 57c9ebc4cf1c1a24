from __future__ import annotations

import os

from siteledger.__main__ import jobs, main


def test_every_job_is_listed():
    names = jobs()
    assert {"boq_totals", "receivables_aging", "project_schedule", "attendance_stream_daily"} <= set(names)


def test_run_writes_a_new_folder(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "totals")
    assert main(["run", "boq_totals", "--tables", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["run", "nonexistent", "--tables", sf001, "--out", out + "2"]) == 2
