"""Order copies, load gaps, value shifts, breakdowns, past health and filled history. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from ragline import schemas
from ragline.operators import orders, shift
from ragline.operators.catalog import is_variance
from ragline.operators.variance import variance_warmup
from ragline.streaming.missed import missed_refreshes, sent_alerts

NAN = float("nan")


def _at(day: int, hour: int = 0, month: int = 1) -> dt.datetime:
    return dt.datetime(2024, month, day, hour)


def test_only_the_last_version_of_an_order_counts(spark):
    staged = [
        (1, _at(1), 7, "new", 5.0, _at(1)), (1, _at(2), 7, "paid", 5.0, _at(1)), (1, _at(2), 7, "paid", 5.0, _at(1)),
        (2, _at(1), None, "new", NAN, _at(1, 23)), (3, _at(1), 1, "New ", 1.0, None), (4, _at(1), 1, "x", 1.0, _at(1)),
        (6, _at(1), 1, "a", 1.0, _at(1)), (6, _at(1), 1, "b", 1.0, _at(1)),
    ]
    copied = [(1, 7, "paid", 5.0, 1, 9), (2, None, "new", NAN, 1, 1), (3, 1, "new", None, 1, 1), (5, 1, "x", 1.0, 1, 1), (6, 1, "b", 1.0, 1, 1), (6, 1, "a", 1.0, 1, 1)]
    stg = spark.createDataFrame(staged, "order_id long, loaded_at timestamp, customer_id long, order_status string, total_amount double, order_ts timestamp")
    dw = spark.createDataFrame(
        [(*r[:4], _at(r[4]).date(), _at(r[5]).date()) for r in copied],
        "order_id long, customer_id long, order_status string, total_amount double, order_date date, load_date date")
    got = {r["order_id"]: (r["difference"], r["changed_columns"]) for r in orders.order_copy_diff(stg, dw).collect()}
    assert got == {
        3: ("changed", ["order_date", "order_status", "total_amount"]), 4: ("staged_only", []), 5: ("warehouse_only", [])}


def _arrive(spark, source: str, *loads: tuple[str, int]) -> None:
    rows = [(" Main", table, "Y", _at(day, 8), 1) for table, day in loads]
    spark.createDataFrame(rows, schemas.REFRESH_METADATA).coalesce(1).write.mode("append").parquet(source)


def test_a_silent_table_gives_one_alert_and_late_loads_end_gaps(spark):
    source, work = tempfile.mkdtemp(prefix="ragline-events-") + "/events", tempfile.mkdtemp(prefix="ragline-missed-")

    def follow() -> tuple[set, list]:
        gaps = missed_refreshes(spark, source, f"{work}/out", f"{work}/checkpoint").collect()
        alerts = sent_alerts(spark, f"{work}/out").orderBy("silent_from").collect()
        return {(r["data_table"], r["silent_from"].day, r["missed_days"], r["resumed_on"] and r["resumed_on"].day) for r in gaps}, [
            (r["data_table"], r["silent_from"].day) for r in alerts]

    # 6 January 2024 is a Saturday.
    _arrive(spark, source, ("a", 3), ("A ", 4), ("b", 4), ("b", 5))
    assert follow() == (set(), [])
    _arrive(spark, source, ("b", 6), ("b", 8))
    assert follow() == ({("a", 5, 2, None)}, [("a", 5)])
    _arrive(spark, source, ("b", 9))
    assert follow() == ({("a", 5, 3, None)}, [("a", 5)])  # still silent: no second alert
    assert follow() == ({("a", 5, 3, None)}, [("a", 5)])  # restarted without news
    _arrive(spark, source, ("a", 6), ("b", 10))
    assert follow() == ({("a", 5, 1, 6), ("a", 8, 2, None)}, [("a", 5), ("a", 8)])


def test_a_shift_shows_though_the_average_stays(spark):
    rows = [(_at(day), 10.0 + i % 2, "x" if i % 4 else None) for day in range(1, 9) for i in range(40)]
    rows += [(_at(9), 0.0 if i % 2 else 21.0, "x") for i in range(40)] + [(_at(10), NAN, "y")]
    staged = spark.createDataFrame(rows, "loaded_at timestamp, amount double, status string")
    texts, numbers = shift.text_summary(staged, ["status"], "loaded_at"), shift.number_summary(staged, ["amount"], "loaded_at")
    got = {(r["data_column"], r["load_date"].day): (r["day_values"], r["shift"]) for r in shift.column_shift(texts, numbers).collect()}
    assert got["status", 7] == (40, None) and got["status", 8] == (40, pytest.approx(0))
    assert got["status", 9] == (40, pytest.approx(0.25)) and got["status", 10] == (1, pytest.approx(1))
    assert got["amount", 8] == (40, pytest.approx(0, abs=0.01)) and got["amount", 9] == (40, pytest.approx(0.5, abs=0.01))
    assert got["amount", 10] == (0, None)
