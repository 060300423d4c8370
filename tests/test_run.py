"""Whole runs against a fresh store: pending tables, reruns, partial runs and resume."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from ragline.operators import catalog as cat
from ragline.operators.invariants import invariant_report
from ragline.sources.tables import TableFolder

AS_OF = "2024-03-31"


@pytest.fixture()
def sql(spark, sf001):
    return TableFolder(spark, sf001).rule_session()


def test_rewritten_history_is_whole_and_rightly_flagged(spark, sf001):
    from ragline.operators.snapshot import rewrite_latest_flags

    tf = TableFolder(spark, sf001)
    rules = cat.normalize_rules(tf.read("rule_definition"))
    status = tf.read("execution_status")
    out = tempfile.mkdtemp(prefix="ragline-flags-") + "/status"
    rewrite_latest_flags(status, status, rules, out)
    written = spark.read.parquet(out)
    assert written.count() == status.count()
    tables = cat.unique_rules(rules).select("rule_id", "data_schema", "data_table")
    latest = written.filter("is_latest_snapshot_flag = 'Y'").join(tables, "rule_id")
    per_table = latest.groupBy("data_schema", "data_table").agg(F.count_distinct("run_seq").alias("runs"))
    assert per_table.filter("runs <> 1").count() == 0 < per_table.count()
