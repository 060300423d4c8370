"""Rule SQL is read by position, and a failure keeps the query's own words."""

from __future__ import annotations

import time

import pytest

from ragline.operators.metrics import QUERY_FAILED, run_sql_metrics, sql_key
from ragline.sources.tables import TableFolder


@pytest.mark.parametrize(
    ("text", "value"),
    [
        ("select sum(x) * 1.5 from values (1.0), (2.0) t(x)", 4.5),
        ("select count_if(x > 0.5) from values (1.0), (0.2) t(x)", 1.0),
        ("select count(*), count(*) from range(3)", 3.0),
        ("select 7 as `a.b`", 7.0),
        ("select cast(null as int)", None),
    ],
)
def test_first_cell(spark, text, value):
    (metric,) = run_sql_metrics(spark, [text])
    assert (metric.value, metric.error_code) == (value, None)


def test_failure_names_the_missing_table(spark):
    good, bad = "select 1", "select count(*) from no_such_table"
    found = {m.key: m for m in run_sql_metrics(spark, [good, bad])}
    assert found[sql_key(good)].value == 1.0
    failed = found[sql_key(bad)]
    assert failed.error_code == QUERY_FAILED and "no_such_table" in failed.error_text


def test_failure_while_running_stays_with_its_rule(spark):
    good, bad = "select 2", "select cast(concat('x', id) as int) from range(1)"
    found = {m.key: m for m in run_sql_metrics(spark, [good, bad])}
    assert found[sql_key(good)].value == 2.0
    assert found[sql_key(bad)].error_code == QUERY_FAILED and found[sql_key(bad)].error_text


def test_texts_with_one_plan_share_a_run(spark):
    one, same, other = "select count(*) from range(3)", "SELECT  COUNT(*)\nFROM range(3);", "select count(*) from range(4)"
    found = {m.key: m for m in run_sql_metrics(spark, [one, same, other])}
    assert [found[sql_key(t)].value for t in (one, same, other)] == [3.0, 3.0, 4.0]
    started = [found[sql_key(t)].started for t in (one, same, other)]
    assert started[0] == started[1] != started[2]
    # With a time limit, each text has a time of its own.
    timed = run_sql_metrics(spark, [one, same], time_limit=60)
    assert [m.value for m in timed] == [3.0, 3.0] and timed[0].started != timed[1].started


def test_rule_queries_leave_no_shuffle_files(spark, tmp_path):
    spark.range(1000).write.parquet(f"{tmp_path}/numbers.parquet")
    blocks = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def shuffled():
        files = blocks.getAllFiles()
        return {files.apply(i).getName() for i in range(files.size()) if files.apply(i).getName().endswith(".data")}

    before = shuffled()
    (metric,) = run_sql_metrics(TableFolder(spark, str(tmp_path)).rule_session(), ["select count(distinct id % 7) from numbers"])
    until = time.monotonic() + 20
    while (left := shuffled() - before) and time.monotonic() < until:
        time.sleep(0.1)
    assert metric.value == 7.0 and not left
