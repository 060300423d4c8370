"""What one run of rule SQL sees: its own tables, schemas, day and time limit. All rules and rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from ragline import jobs, schemas
from ragline.operators.metrics import TIMEOUT, as_of_day, run_sql_metrics, sql_key
from ragline.operators.variance import variance_over_days
from ragline.sources.tables import TableFolder
from tests.helpers import history_frame

DAY = dt.date(2024, 3, 5)


def _values(session, *texts, **options):
    found = {m.key: m for m in run_sql_metrics(session, texts, **options)}
    return [found[sql_key(t)].error_code or found[sql_key(t)].value for t in texts]


def _folder(spark, **tables) -> str:
    folder = tempfile.mkdtemp(prefix="ragline-folder-")
    for name, rows in tables.items():
        spark.range(rows).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_runs_over_two_folders_see_their_own_tables_only(spark):
    one = TableFolder(spark, _folder(spark, a=3, b=4)).rule_session()
    other = TableFolder(spark, _folder(spark, a=5)).rule_session()
    texts = ("select count(*) from a", "select count(*) from b")
    assert (_values(one, *texts), _values(other, *texts)) == ([3.0, 4.0], [5.0, "QUERY_FAILED"])
    assert _values(spark, *texts) == ["QUERY_FAILED"] * 2


def test_tables_of_one_name_are_told_apart_by_schema(spark):
    folder = _folder(spark, a=3, b=4)
    more = _folder(spark, a=7)
    session = TableFolder(spark, folder).rule_session({"new": {"a": f"{folder}/a.parquet"}, "old": {"a": f"{more}/a.parquet"}})
    texts = ["a", "new.a", "old.a", "old.b", "old.a join new.a using (id)", "b where exists (select 1 from new.a where a.id = b.id)"]
    assert _values(session, *[f"select count(*) from {t}" for t in texts]) == [3.0, 3.0, 7.0, "QUERY_FAILED", 3.0, 3.0]
    assert [s.name for s in spark.catalog.listDatabases()] == ["default"]


@pytest.mark.parametrize(
    ("text", "bound"),
    [
        ("select current_date()", "select DATE'2024-03-05'"),
        ("select CURRENT_DATE - 1, curdate( )", "select DATE'2024-03-05' - 1, DATE'2024-03-05'"),
        ("select now(), current_timestamp", "select TIMESTAMP'2024-03-05 23:59:59.999999Z', TIMESTAMP'2024-03-05 23:59:59.999999Z'"),
        ("select 'now() it''s', now, t.current_date, `now()` -- now()", None),
        ("select 1 as current_date, my_current_date /* current_date */", None),
    ],
)
def test_the_clock_of_rule_sql_is_the_runs_day(text, bound):
    assert as_of_day(text, DAY) == (bound or text)


def test_a_query_over_its_time_limit_fails_alone(spark):
    endless = "select count(*) from range(1000000000000) a cross join range(1000) b where (a.id + b.id) % 7 = 8"
    assert _values(spark, endless, "select 5", "select nothing", time_limit=2) == [TIMEOUT, 5.0, "QUERY_FAILED"]
    assert list(spark.sparkContext.statusTracker().getActiveJobsIds()) == []


def _results(store) -> list[tuple]:
    return sorted((r["rule_id"], r["snapshot_date"].day, r["rule_result"]) for r in store.read("rule_results").collect())


def test_history_rows_that_share_an_execution_id_all_count(spark):
    history = history_frame(spark, "v", [10, 20, 30]).withColumns(
        {"execution_id": F.lit("same"), "snapshot_date": F.lit(dt.date(2024, 1, 1)), "run_seq": F.lit(1).cast("long"),
         "execution_start": F.lit(dt.datetime(2024, 1, 1))})
    unit = spark.createDataFrame([("v", 9, DAY, 3, 1, 99, 40.0, None)],
                                 "rule_id string, run_seq long, snapshot_date date, process_days int, amber long, red long, n double, n_err string")
    assert variance_over_days(unit, history).first()["denominator_result"] == 20.0


def test_a_huge_result_gets_thresholds_too(spark):
    folder = tempfile.mkdtemp(prefix="ragline-folder-")
    rows = history_frame(spark, "huge", [1.0, 2.0]).withColumn("rule_result", F.lit(1e19))
    rows.unionByName(history_frame(spark, "low", [1.0]).withColumn("rule_result", F.lit(-1e300))).write.parquet(f"{folder}/rule_results.parquet")
    got = {r["rule_id"]: r["proposed_amber"] for r in jobs.threshold_proposal(spark, folder).collect()}
    assert got["huge"] > 2**62 and got["low"] < -(2**62)
