"""Order comparisons and the Variance replay on small rows with expected values written out."""

from __future__ import annotations

from datetime import date, datetime

from ragline.operators.orders import stg_dw_amount_mismatch
from ragline.operators.variance import variance_history_backfill


def test_orders_without_any_equal_amount(spark):
    nan = float("nan")
    schema = "order_id long, total_amount double"
    stg = spark.createDataFrame([(1, 5.0), (1, 6.0), (2, 5.0), (3, None), (4, nan), (5, 1.0), (None, 1.0), (6, -0.0)], schema)
    dw = spark.createDataFrame([(1, 6.0), (2, 7.0), (2, 9.0), (3, None), (4, nan), (None, 2.0), (6, 0.0), (7, 1.0)], schema)
    rows = {tuple(r) for r in stg_dw_amount_mismatch(stg, dw).collect()}
    assert rows == {(2, 5.0, 5.0, 7.0, 9.0), (3, None, None, None, None), (4, None, None, None, None)}


def test_replay_uses_the_rows_just_before_each_row(spark):
    rules = spark.createDataFrame([("a", 2), ("b", 3)], "rule_id string, process_days int")
    start = datetime(2024, 1, 1)
    numbers = {"a": [10.0, 20.0, 30.0, 25.0, 0.0, 0.0, 5.0], "b": [4.0, 4.0, 4.0, 5.0]}
    stored = [
        (f"{rule}{i}", rule, date(2024, 1, 1 + i), i, start, n, 10, 50, None, "Green")
        for rule, all_numbers in numbers.items()
        for i, n in enumerate(all_numbers)
    ]
    results = spark.createDataFrame(
        stored + stored[:3],  # repeated rows count once
        "execution_id string, rule_id string, snapshot_date date, run_seq long, execution_start timestamp, numerator_result double,"
        " amber_threshold long, red_threshold long, rule_result double, result_rag string",
    )
    rows = {r["execution_id"]: (r["expected_result"], r["expected_rag"]) for r in variance_history_backfill(rules, results).collect()}
    warm_up = (None, "Green")
    assert len(rows) == 11
    assert [rows[f"a{i}"] for i in range(6)] == [warm_up, warm_up, (100.0, "Red"), (0.0, "Green"), (100.0, "Red"), (100.0, "Red")]
    assert rows["a6"][0] is None  # the average before it is zero
    assert [rows[f"b{i}"] for i in range(4)] == [warm_up, warm_up, warm_up, (25.0, "Amber")]
