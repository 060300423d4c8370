"""Failure reasons, catalog coverage, scorecards, thresholds and history repair (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from ragline import schemas
from ragline.operators import history
from ragline.operators.catalog import active_rules, catalog_coverage, validate_rules
from ragline.operators.checks import evaluate_rules
from ragline.operators.snapshot import repair_history
from tests.helpers import rules_frame

DAY = dt.date(2024, 1, 5)


def results_frame(spark, rows):
    """Stored results from (rule, run_seq, result, stored grade), with thresholds 1 and 10."""
    ts = dt.datetime(2024, 1, 5, 12)
    full = [(r, "Table", f"{r.strip()}{seq}", DAY, "N", "N", ts, ts, 0.0, value, None, value, "Count", 1, 10, rag, seq)
            for r, seq, value, rag in rows]
    return spark.createDataFrame(full, schemas.RULE_RESULTS)


def status_frame(spark, rows):
    """Stored attempts from (rule, run_seq, success)."""
    full = [(f"{r.strip()}{seq}", r, DAY, "Y", ok, None, seq) for r, seq, ok in rows]
    return spark.createDataFrame(full, schemas.EXECUTION_STATUS)


def test_catalog_coverage(spark):
    rules = rules_frame(spark, [
        {"rule_id": "a", "data_table": "t", "data_column": "x"},
        {"rule_id": "a", "data_table": "t", "data_column": "x"},
        {"rule_id": "b", "data_table": "t", "data_column": "gone"},
        {"rule_id": "c", "data_table": None, "data_column": "x"},
        {"rule_id": "d", "data_table": "t", "data_column": None},
        {"rule_id": "e", "data_table": "t", "data_column": "y", "status": "Retired"},
    ])
    found = {tuple(r) for r in catalog_coverage(rules, {"t": ["x", "y"]}).collect()}
    assert found == {("t", "x", 1, "watched"), ("t", "y", 0, "unwatched"), ("t", "gone", 1, "missing_column"),
                     (None, "x", 1, "missing_table")}


def test_dimension_scorecard_reads_the_newest_run_only(spark):
    names = ["green", "amber", "fails", "new", "dropped"]
    rules = rules_frame(spark, [{"rule_id": n, "data_schema": None} for n in names]
                        + [{"rule_id": "never", "data_table": "other"}])
    status = status_frame(spark, [("green ", 2, "Y"), ("amber", 2, "Y"), ("fails", 1, "Y"), ("fails", 2, "N"), ("dropped", 1, "Y")])
    results = results_frame(spark, [("green", 2, 0.0, "Green"), ("green", 2, 0.0, "Green"), ("amber", 2, 5.0, "Amber"),
                                    ("amber", 2, 0.0, "Green"), ("fails", 1, 0.0, "Green"), ("dropped", 1, 50.0, "Red")])
    found = {tuple(r) for r in history.dimension_scorecard(rules, results, status).collect()}
    assert found == {(None, "t", "Completeness", 5, 1, 1, 0, 1, 2, 20.0), ("main", "other", "Completeness", 1, 0, 0, 0, 0, 1, 0.0)}


def test_threshold_proposal_matches_counting(spark):
    rng = random.Random(4)
    values = {"few": [3.5, 2.0], "ties": [7.0] * 150, "wide": [round(rng.uniform(-9000, 90000), 2) for _ in range(500)],
              "edge": [float(v) for v in range(4080, 4180)]}
    rows = [(rule, i, v, "Green") for rule, vs in values.items() for i, v in enumerate(vs)]
    rows += [rows[0], ("few", 90, float("nan"), "Green"), ("few", 91, float("inf"), "Green"), ("few", 92, None, "Green")]
    found = {r["rule_id"]: r for r in history.threshold_proposal(results_frame(spark, rows)).collect()}
    assert set(found) == set(values)
    for rule, vs in values.items():
        row = found[rule]
        def reach(t, vs=vs):
            return sum(v >= t for v in vs)

        for name, one_in in (("proposed_amber", 20), ("proposed_red", 100)):
            assert reach(row[name]) <= len(vs) / one_in < reach(row[name] - 1)
        assert (row["results"], row["alerts_now"], row["alerts_proposed"]) == (len(vs), reach(1), reach(row["proposed_amber"]))


def test_repaired_history_is_whole_right_and_stable(spark, tmp_path):
    rules = rules_frame(spark, [{"rule_id": "a"}, {"rule_id": "b"}])
    element = [(DAY, None, "s", "main", "t", "c", 1, 1, 0, 2, "N", "Green", 2), (DAY, None, "s", "main", "t", "c", 2, 0, 0, 2, "N", "Green", 1)]
    table = [("s", "main", "t", DAY, "Amber", "Green", 0, 0, 1, 1, "Y", "Green", None, 2),
             ("s", "main", "t", DAY, "Amber", None, None, None, None, None, "N", "Amber", None, 1)]
    outputs = {
        "rule_results": results_frame(spark, [(" a", 1, 5.0, "Amber"), (" a", 1, 5.0, "Amber"), ("b", 2, 50.0, "Green")]),
        "execution_status": status_frame(spark, [("a", 1, "Y"), ("b", 2, "Y"), ("a", 2, "N")]),
        "element_health": spark.createDataFrame(element, schemas.ELEMENT_HEALTH),
        "table_health": spark.createDataFrame(table, schemas.TABLE_HEALTH),
    }
    first = {tuple(r) for r in repair_history(outputs, rules, str(tmp_path / "one")).collect()}
    assert first == {("rule_results", DAY, 3, 2, 1, 1), ("execution_status", DAY, 3, 3, 1, 0),
                     ("element_health", DAY, 2, 2, 1, 1), ("table_health", DAY, 2, 2, 0, 1)}
    repaired = {n: spark.read.schema(df.schema).parquet(str(tmp_path / "one" / n)) for n, df in outputs.items()}
    kept = {(r["rule_id"], r["is_latest_snapshot_flag"], r["result_rag"]) for r in repaired["rule_results"].collect()}
    assert kept == {(" a", "N", "Amber"), ("b", "Y", "Red")}
    assert repaired["table_health"].filter(F.col("run_seq") == 2).first()["overall_table_health"] == "Red"
    again = repair_history(repaired, rules, str(tmp_path / "two"))
    assert again.filter("rows_read <> rows_written or flags_changed > 0 or grades_changed > 0").count() == 0
