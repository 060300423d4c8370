"""Catalog trimming and validation."""

from __future__ import annotations


from ragline.functions import parse_threshold, trim_ws
from ragline.operators import catalog as cat
from tests.helpers import rules_frame


def test_trim_removes_spaces_tabs_and_no_break_spaces(spark):
    df = spark.createDataFrame([(" a\t",), (" b  ",), ("   ",), (None,), ("In Side",)], "v string")
    got = [r[0] for r in df.select(trim_ws("v")).collect()]
    assert got == ["a", "b", "", None, "In Side"]


def test_normalize_is_idempotent(spark, sf001):
    from ragline.sources.tables import TableFolder

    raw = TableFolder(spark, sf001).read("rule_definition")
    once = cat.normalize_rules(raw)
    twice = cat.normalize_rules(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.count() == raw.count()


def test_integer_threshold_strings(spark):
    values = ["07", "+3", "-2", "2.5", "1e2", "5%", "", "ten", "99999999999999999999", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_threshold("v")).collect()]
    assert got == [7, 3, -2, None, None, None, None, None, None, None]


def test_first_validation_error_wins(spark):
    rules = rules_frame(
        spark,
        [
            {"rule_id": "ok"},
            {"rule_id": "dup", "amber_threshold": "x"},
            {"rule_id": "dup"},
            {"rule_id": "inv", "amber_threshold": "2.5"},
            {"rule_id": "order", "amber_threshold": "10", "red_threshold": "5"},
            {"rule_id": "var", "rule_behavior": "Variance"},
            {"rule_id": "p2p", "rule_behavior": "P2P"},
            {"rule_id": "pct", "threshold_type": "Percent"},
            {"rule_id": "type", "threshold_type": None},
            {"rule_id": "p2ptype", "rule_behavior": "standard", "threshold_type": None, "denominator_sql": "select 1"},
            {"rule_id": " pad\t", "amber_threshold": " 5 ", "red_threshold": " 5"},
        ],
    )
    got = {r["rule_id"]: r["error_code"] for r in cat.validate_rules(cat.normalize_rules(rules)).collect()}
    assert got == {
        "ok": None,
        "dup": "DUPLICATE_RULE_ID",
        "inv": "THRESHOLD_INVALID",
        "order": "THRESHOLD_ORDER",
        "var": "PROCESS_DAYS_MISSING",
        "p2p": "DENOMINATOR_SQL_MISSING",
        "pct": "DENOMINATOR_SQL_MISSING",
        "type": "THRESHOLD_TYPE_MISSING",
        "p2ptype": "THRESHOLD_TYPE_MISSING",
        "pad": None,
    }


def test_active_is_exact_after_trim(spark):
    rules = rules_frame(
        spark,
        [
            {"rule_id": "a", "status": " Active\t"},
            {"rule_id": "b", "status": "active"},
            {"rule_id": "c", "status": "ACTIVE"},
            {"rule_id": "d", "status": None},
            {"rule_id": "e", "status": "Active", "data_table": "other"},
        ],
    )
    tables = cat.tables_frame(spark, [("main", "t")])
    got = [r["rule_id"] for r in cat.active_rules(cat.normalize_rules(rules), tables).collect()]
    assert got == ["a"]


def test_rule_level_blank_column_is_an_element(spark):
    rules = rules_frame(spark, [{"rule_id": "t"}, {"rule_id": "e", "data_column": "  "}])
    got = {r[0]: r[1] for r in cat.normalize_rules(rules).select("rule_id", cat.rule_level().alias("l")).collect()}
    assert got == {"t": "Table", "e": "Data Element"}
