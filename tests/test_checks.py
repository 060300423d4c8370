"""Grading, rounding and the error codes of each check, on made-up rules and tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ragline.functions import grade, r2
from ragline.operators import catalog as cat
from ragline.operators.checks import evaluate_rules
from tests.helpers import history_frame, rules_frame

AS_OF = dt.date(2024, 1, 30)


@pytest.fixture(scope="module")
def small_tables(spark):
    # Made-up monitored table: ids 0..99, value = id, with ten NULL values.
    spark.range(100).select(
        F.col("id"), F.when(F.col("id") % 10 == 0, F.lit(None)).otherwise(F.col("id")).alias("v")
    ).createOrReplaceTempView("grading_t")
    return "grading_t"


def evaluate(spark, rules, history=None):
    checked = cat.validate_rules(cat.normalize_rules(rules))
    if history is None:
        history = history_frame(spark, "none", [])
    out = evaluate_rules(spark, checked.filter(cat.is_active()), history, AS_OF)
    return {r["rule_id"]: r for r in out.collect()}


def test_boundaries_and_equal_thresholds(spark):
    df = spark.createDataFrame(
        [(4.99, 5, 10), (5.0, 5, 10), (9.99, 5, 10), (10.0, 5, 10), (4.0, 5, 5), (5.0, 5, 5), (None, 5, 10)],
        "v double, a bigint, r bigint",
    )
    got = [x[0] for x in df.select(grade("v", "a", "r")).collect()]
    assert got == ["Green", "Amber", "Amber", "Red", "Green", "Red", "Green"]


def test_rounding_ties_follow_round_half_even_on_doubles(spark):
    df = spark.createDataFrame([(0.125,), (0.545,), (1.015,), (2.675,), (-0.125,)], "v double")
    assert [x[0] for x in df.select(r2("v")).collect()] == [0.12, 0.55, 1.01, 2.68, -0.12]


def test_standard_percent_rounds_then_grades(spark, small_tables):
    rules = rules_frame(
        spark,
        [
            {"rule_id": "pct", "threshold_type": "Percent", "amber_threshold": "5", "red_threshold": "10",
             "numerator_sql": "select 4996", "denominator_sql": "select 100000"},
            {"rule_id": "nulls", "threshold_type": "Percent", "amber_threshold": "5", "red_threshold": "10",
             "numerator_sql": f"select count(*) from {small_tables} where v is null",
             "denominator_sql": f"select count(*) from {small_tables};  "},
        ],
    )
    got = evaluate(spark, rules)
    assert (got["pct"]["rule_result"], got["pct"]["result_rag"]) == (5.0, "Amber")
    assert (got["nulls"]["rule_result"], got["nulls"]["result_rag"], got["nulls"]["denominator_result"]) == (10.0, "Red", 100.0)


def test_unknown_behaviour_runs_point_to_point(spark):
    rules = rules_frame(
        spark,
        [{"rule_id": "p", "rule_behavior": "standard", "threshold_type": "Percent", "amber_threshold": "5",
          "red_threshold": "10", "numerator_sql": "select 200", "denominator_sql": "select 10"}],
    )
    got = evaluate(spark, rules)["p"]
    assert (got["rule_result"], got["result_rag"], got["denominator_result"]) == (5.0, "Amber", 10.0)


def test_each_rule_error_is_isolated(spark, small_tables):
    rules = rules_frame(
        spark,
        [
            {"rule_id": "good", "numerator_sql": f"select count(*) from {small_tables}"},
            {"rule_id": "missing_table", "numerator_sql": "select count(*) from no_such_table"},
            {"rule_id": "missing_column", "numerator_sql": f"select count(no_such_column) from {small_tables}"},
            {"rule_id": "empty", "numerator_sql": f"select id from {small_tables} where id < 0"},
            {"rule_id": "null", "numerator_sql": f"select max(id) from {small_tables} where id < 0"},
            {"rule_id": "runtime", "numerator_sql": "select cast('x' as int)"},
            {"rule_id": "command", "numerator_sql": "drop table grading_t"},
            {"rule_id": "two_statements", "numerator_sql": "select 1; select 2"},
            {"rule_id": "blank", "numerator_sql": ""},
            {"rule_id": "nan", "numerator_sql": "select cast('NaN' as double)"},
            {"rule_id": "zero_num", "rule_behavior": "P2P", "threshold_type": "Percent",
             "numerator_sql": "select 0", "denominator_sql": "select 5"},
            {"rule_id": "zero_den", "threshold_type": "Percent", "numerator_sql": "select 5", "denominator_sql": "select 0"},
            {"rule_id": "null_den", "threshold_type": "Percent", "numerator_sql": "select 5",
             "denominator_sql": "select cast(null as int)"},
            {"rule_id": "p2p_count", "rule_behavior": "PTP", "threshold_type": "COUNT", "numerator_sql": "select 3",
             "denominator_sql": "select count(*) from no_such_table"},
        ],
    )
    got = evaluate(spark, rules)
    codes = {k: v["error_code"] for k, v in got.items()}
    assert codes == {
        "good": None,
        "missing_table": "QUERY_FAILED",
        "missing_column": "QUERY_FAILED",
        "empty": "EMPTY_RESULT",
        "null": "NULL_NUMERATOR",
        "runtime": "QUERY_FAILED",
        "command": "QUERY_FAILED",
        "two_statements": "QUERY_FAILED",
        "blank": "QUERY_FAILED",
        "nan": "NULL_NUMERATOR",
        "zero_num": "ZERO_NUMERATOR",
        "zero_den": "ZERO_DENOMINATOR",
        "null_den": "NULL_DENOMINATOR",
        "p2p_count": None,
    }
    assert got["good"]["rule_result"] == 100.0
    assert got["p2p_count"]["rule_result"] == 3.0
    assert spark.table("grading_t").count() == 100
    for code_row in got.values():
        if code_row["error_code"]:
            assert code_row["rule_result"] is None and code_row["result_rag"] is None


def _variance_rule(n, numerator, amber="1", red="10"):
    return {"rule_id": "v", "rule_behavior": "Variance", "threshold_type": "Percent", "process_days": n,
            "amber_threshold": amber, "red_threshold": red, "numerator_sql": f"select {numerator}"}


@pytest.mark.parametrize(
    "window,history,numerator,expected",
    [
        (3, [100, 110], 50, (None, "Green", None)),
        (3, [999, 100, 110, 120], 88, (20.0, "Red", None)),
        (2, [0, 0], 5, (None, None, "BASELINE_ZERO")),
        (1, [-100], 100, (-200.0, "Green", None)),
    ],
    ids=["warm-up", "newest-n-only", "zero-baseline", "negative-baseline"],
)
def test_variance_cases(spark, window, history, numerator, expected):
    rules = rules_frame(spark, [_variance_rule(window, numerator)])
    got = evaluate(spark, rules, history_frame(spark, "v", history))["v"]
    assert (got["rule_result"], got["result_rag"], got["error_code"]) == expected


def test_rules_sharing_sql_see_one_value(spark):
    rules = rules_frame(
        spark,
        [{"rule_id": "a", "numerator_sql": "select rand()"},
         {"rule_id": "b", "numerator_sql": "  select rand() ;"}],
    )
    got = evaluate(spark, rules)
    assert got["a"]["numerator_result"] == got["b"]["numerator_result"]
