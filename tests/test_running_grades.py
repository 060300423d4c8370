"""Grades of a growing table equal those of a full read on every load day (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from ragline.streaming.running import mergeable, running_rule_grades

SCHEMA = "id bigint, amount double, code string, loaded_at timestamp"
DAYS = [dt.datetime(2024, 1, day, 12) for day in (1, 2, 3)]
RULES = [
    ("negative", "orders", "Percent", "count_if(amount < 0)", "count(*)"),
    ("missing", "orders", "count", "count(*) - COUNT(code)", None),
    ("missing_too", "orders", "count", "count(*) - count(code)", None),
    ("repeated", "orders", "count", "count(id) - count(distinct id)", None),
    ("pairs", "orders", "count", "count(distinct id, code)", None),
    ("span", "orders", "count", "max(amount) - min(amount)", None),
    ("mean", "orders", "count", "avg(amount)", None),
    ("total", "orders", "count", "sum(amount) * 0.5", None),
    ("bracket", "orders", "count", "count_if(code = 'sum(id)')", None),
    ("median", "orders", "count", "median(id)", None),
    ("some", "orders", "count", "count(*) filter (where id > 1)", None),
    ("latest", "orders", "count", "datediff(max(loaded_at), min(loaded_at))", None),
    ("fails_from_two", "orders", "count", "sum(1 / (id % 4))", None),
    ("fails_at_first", "orders", "count", "count(*) / count_if(id = 2)", None),
    ("fails_always", "orders", "count", "count(*) / count_if(1 = 0)", None),
    ("never_any", "orders", "count", "count(distinct nullif(id, id))", None),
    ("unknown", "orders", "count", "count(no_such_column)", None),
    ("elsewhere", "other", "count", "count(*)", None),
]
ONE, TWO, THREE = DAYS
LOADS = [
    [(1, -1.0, "a", ONE), (1, 3.0, None, ONE), (2, None, "sum(id)", TWO)],
    [(4, 7.5, "a", TWO), (1, 3.0, None, ONE), (3, float("nan"), "b", THREE)],  # with a late row, which is also a repeat
    [(2, -4.0, "a", ONE)],
]


def test_only_what_can_be_merged_is_taken_apart(spark):
    empty = spark.createDataFrame([], SCHEMA)
    names = lambda text: [(p.text, p.distinct) for p in mergeable(text, empty)[1]]
    assert names("count(*) - count(distinct upper(code))") == [("count(*)", False), ("count( upper(code))", True)]
    assert names("count_if(code = ')' or id in (1, 2)) + 1") == [("count_if(code = ')' or id in (1, 2))", False)]
    for text in ("median(id)", "count(*) + median(id)", "sum(distinct id)", "max(code)", "if(count(*) > 1, 'max(id)', 1)"):
        assert mergeable(text, empty) is None
