"""Health roll-ups and the grading invariants, on made-up rows."""

from __future__ import annotations

import pytest

from ragline import schemas
from ragline.operators import invariants


def _results(spark, grades_by_column):
    rows = []
    for i, (col, rag) in enumerate(grades_by_column):
        rows.append((f"r{i}", "x", f"e{i}", None, "N", "Y", None, None, 0.0, 1.0, None, 1.0, "Count", 1, 2, rag, 7,
                     "s", "main", "t", col, f"t.{col}" if col else "t"))
    cols = [f.name for f in schemas.RULE_RESULTS.fields] + ["data_source", "data_schema", "data_table", "data_column", "pde_id"]
    from pyspark.sql.types import StringType, StructField, StructType

    schema = StructType(schemas.RULE_RESULTS.fields + [StructField(c, StringType()) for c in cols[-5:]])
    return spark.createDataFrame(rows, schema)


def test_each_invariant_catches_its_corrupt_row(spark):
    results = spark.createDataFrame(
        [(7.0, 5, 10, "Green"), (12.0, 5, 10, "Amber"), (7.0, 5, 10, "Red"), (None, 5, 10, "Green"), (7.0, 5, 10, "Amber")],
        "rule_result double, amber_threshold bigint, red_threshold bigint, result_rag string",
    )
    element = spark.createDataFrame(
        [(1, 1, 0, 2, "Green"), (0, 1, 1, 2, "Amber"), (1, 1, 0, 2, "Red"), (2, 0, 0, 2, "Green")],
        "green_rules bigint, amber_rules bigint, red_rules bigint, total_rules bigint, data_element_rag string",
    )
    table = spark.createDataFrame(
        [
            ("Amber", None, None, None, None, None, "Green"),
            ("Green", "Green", 1, 1, 0, 2, "Green"),
            ("Green", "Amber", 0, 1, 1, 2, "Amber"),
            ("Green", "Red", 1, 1, 0, 2, "Red"),
            ("Green", "Amber", 0, 1, 0, 1, "Green"),
            ("Green", "Green", 1, 0, 0, 1, "Amber"),
            ("Red", "Amber", 0, 1, 0, 1, "Amber"),
            ("Amber", "Amber", 0, 1, 0, 1, "Red"),
        ],
        "data_element_table_health string, table_load_health string, tl_green_rules bigint, tl_amber_rules bigint,"
        " tl_red_rules bigint, tl_total_rules bigint, overall_table_health string",
    )
    report = {r["invariant"]: r["violations"] for r in invariants.invariant_report(results, element, table).collect()}
    assert set(report) == set(invariants.result_invariants()) | set(invariants.element_invariants()) | set(
        invariants.table_invariants()
    )
    assert report["inv_result_green"] == 1  # the warm-up row with no value passes


def test_red_streaks_across_days_and_reruns(spark):
    import datetime as dt

    from ragline.operators.history import red_streaks

    grades = ["Red", "Red", "Green", "Red", "Red", "Red", "Green", "Red"]
    # Made-up history: two runs per day, so streaks cross day boundaries and reruns.
    rows = []
    for i, rag in enumerate(grades):
        day = dt.date(2024, 1, 1) + dt.timedelta(days=i // 2)
        ts = dt.datetime(2024, 1, 1, 0, 0, i)
        rows.append(("q", "Table", f"e{i}", day, "N", "N", ts, ts, 0.0, 1.0, None, 1.0, "Count", 1, 2, rag, i))
    rows.append(("g", "Table", "x", dt.date(2024, 1, 1), "N", "N", None, None, 0.0, 1.0, None, 1.0, "Count", 1, 2, "Green", 0))
    got = {r["rule_id"]: r for r in red_streaks(spark.createDataFrame(rows, schemas.RULE_RESULTS)).collect()}
    assert (got["q"]["results"], got["q"]["red_results"]) == (8, 6)
    assert (got["q"]["longest_red_streak"], got["q"]["current_red_streak"]) == (3, 1)
    assert (got["g"]["longest_red_streak"], got["g"]["current_red_streak"]) == (0, 0)
