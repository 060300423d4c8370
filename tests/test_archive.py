"""Archiving old history leaves everything that is read from it as it was."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ragline import schemas
from ragline.jobs import _variance_rules
from ragline.operators import catalog as cat
from ragline.operators.archive import archive_history
from ragline.operators.snapshot import GRADES_OF, latest_health_snapshot, latest_rule_snapshot
from ragline.operators.variance import variance_baseline, variance_warmup
from ragline.sources.tables import TableFolder
from tests.helpers import history_frame, rules_frame

AS_OF = "2024-03-31"


def counted(rows):
    """Rows as a multiset, whatever their order."""
    return sorted(map(repr, rows.collect()))


@pytest.mark.parametrize("tables", ["odd", "sf0001"])
def test_latest_rows_and_baselines_stay(spark, request, tmp_path, tables):
    folder = TableFolder(spark, request.getfixturevalue(tables))
    outputs = {name: folder.read(name) for name in GRADES_OF}
    rules, variance_rules = cat.normalize_rules(folder.read("rule_definition")), _variance_rules(folder)

    def archived(stored, out):
        report = archive_history(stored, rules, variance_rules, AS_OF, 30, str(tmp_path / out)).collect()
        parts = {n: spark.read.schema(T.StructType([*r.schema, T.StructField("archived", T.BooleanType())])).parquet(str(tmp_path / out / n)) for n, r in stored.items()}
        return report, {n: p.where("NOT archived").drop("archived") for n, p in parts.items()}, parts

    report, kept, parts = archived(outputs, "once")
    for name, rows in outputs.items():
        assert counted(parts[name].select(*rows.columns)) == counted(rows)
        days = {r["snapshot_date"] for r in report if r["output_table"] == name and r["rows_archived"]}
        assert days and max(days) < dt.date(2024, 3, 1)
    assert sum(r["rows_archived"] for r in archived(kept, "twice")[0]) == 0

    results, status = outputs["rule_results"], outputs["execution_status"]
    assert counted(variance_baseline(variance_rules, kept["rule_results"], AS_OF)) == counted(variance_baseline(variance_rules, results, AS_OF))
    waiting = lambda rows: counted(variance_warmup(variance_rules, rows, AS_OF).select("rule_id", "in_warmup"))
    assert waiting(kept["rule_results"]) == waiting(results)
    latest = lambda s: counted(latest_rule_snapshot(s, rules).where("is_latest = 'Y'"))
    assert latest(kept["execution_status"]) == latest(status)
    healthy = lambda o: counted(latest_health_snapshot(o["element_health"], o["table_health"]).where("is_latest = 'Y'"))
    assert healthy(kept) == healthy(outputs)


def test_a_rule_keeps_its_window_and_a_new_rule_everything(spark, tmp_path):
    """Made-up rules with a result on each of ten days in January; the newest run is another rule's."""
    rules = rules_frame(spark, [{"rule_id": i, "rule_behavior": b, "process_days": n} for i, b, n in (
        ("long", "Variance", 3), ("new", "Variance", 11), ("plain", "Standard", None), ("last", "Standard", None))])
    results = history_frame(spark, "long", range(10))
    for other in ("new", "plain"):
        results = results.union(history_frame(spark, other, range(10)))
    last = spark.createDataFrame([("f" * 16, "last", dt.date(2024, 1, 20), "Y", "Y", None, 99)], schemas.EXECUTION_STATUS)
    outputs = {"rule_results": results.union(results.where("rule_id = 'long'")), "execution_status": last}
    variance_rules = rules.where("rule_behavior = 'Variance'")
    archive_history(outputs, rules, variance_rules, AS_OF, 30, str(tmp_path / "out"))
    stored = spark.read.parquet(str(tmp_path / "out" / "rule_results")).where("NOT archived")
    kept = {r["rule_id"]: (r["n"], r["first"].day) for r in stored.groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("snapshot_date").alias("first")).collect()}
    assert kept == {"long": (6, 8), "new": (10, 1)}
