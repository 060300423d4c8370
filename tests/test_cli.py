"""The command line runs one job and writes its result."""

from __future__ import annotations

import tempfile

import pytest

from ragline.__main__ import available_jobs, main


def test_every_query_job_is_offered():
    jobs = available_jobs()
    for name in ("scheduled_quality_run", "overall_table_health", "scalar_sql_metric", "red_streaks"):
        assert name in jobs


def test_writes_the_result(spark, sf0001):
    out = tempfile.mkdtemp(prefix="ragline-cli-") + "/pending"
    assert main(["pending_tables", sf0001, "--as-of", "2024-03-30", "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["data_schema", "data_table"]


def test_rejects_a_day_for_jobs_without_one(sf0001):
    with pytest.raises(SystemExit):
        main(["rule_level_label", sf0001, "--as-of", "2024-03-30"])
