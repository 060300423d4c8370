"""Small hand-built inputs for unit tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ragline import schemas

RULE_DEFAULTS = {
    "status": "Active",
    "data_source": "testdata",
    "data_schema": "main",
    "data_table": "t",
    "data_column": None,
    "cde_flag": "N",
    "catalog_id": None,
    "rule_description": "made-up rule",
    "dq_dimension": "Completeness",
    "rule_behavior": "Standard",
    "rule_type": "Technical",
    "rule_priority": "High",
    "threshold_type": "Count",
    "amber_threshold": "1",
    "red_threshold": "10",
    "variance_type": None,
    "cde_id": None,
    "numerator_sql": "select 0",
    "denominator_sql": None,
    "process_days": None,
}


def rules_frame(spark, rows: list[dict]):
    """A catalog with declared schema; unspecified fields take neutral defaults."""
    names = [f.name for f in schemas.RULE_DEFINITION.fields]
    data = []
    for r in rows:
        full = {**RULE_DEFAULTS, **r}
        data.append(tuple(full[n] for n in names))
    df = spark.createDataFrame(data, schemas.RULE_DEFINITION)
    return df.withColumn("catalog_row", F.monotonically_increasing_id())


def history_frame(spark, rule_id: str, numerators: list[float], start=dt.date(2024, 1, 1), amber=1, red=10):
    """Stored results of one rule, one per day, oldest first."""
    rows = []
    for i, n in enumerate(numerators):
        day = start + dt.timedelta(days=i)
        ts = dt.datetime(day.year, day.month, day.day, 12, 0, 0)
        rows.append((rule_id, "Table", f"{i:016x}", day, "N", "N", ts, ts, 0.0, float(n), None, None,
                     "Percent", amber, red, "Green", i))
    return spark.createDataFrame(rows, schemas.RULE_RESULTS)
