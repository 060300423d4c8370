"""Plan shape: pushdown, no Python in expression paths, bounded top-N, and the multi-day path."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ragline import jobs
from ragline.operators import catalog as cat
from ragline.operators.variance import variance_baseline, variance_over_days, variance_warmup
from ragline.operators.checks import grade_rules
from ragline.operators.metrics import evaluate_metrics, rule_metric_requests
from tests.helpers import history_frame, rules_frame


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_health_and_audits_stay_in_the_jvm(spark, sf001):
    for name in ("element_health_rollup", "overall_table_health", "output_invariant_report",
                 "daily_reconciliation_report", "stg_dw_amount_mismatch", "table_health_timeline"):
        plan = _plan(getattr(jobs, name)(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(jobs.recon_success_results(spark, sf001))
    assert "PushedFilters: [IsNotNull(snapshot_date), EqualTo(snapshot_date" in plan
    late = _plan(jobs.stg_orders_late_loads(spark, sf001))
    assert "ReadSchema: struct<order_ts:timestamp,loaded_at:timestamp>" in late


def test_baseline_ranks_with_a_bounded_window(spark):
    rules = rules_frame(spark, [{"rule_id": "v", "rule_behavior": "Variance", "process_days": 3}])
    base = variance_baseline(cat.normalize_rules(rules), history_frame(spark, "v", list(range(50))), "2030-01-01")
    assert "WindowGroupLimit" in _plan(base)
    assert base.first()["baseline"] == 48.0


def test_multi_day_variance_equals_day_by_day(spark):
    numerators = [100, 120, 90, 0, 0, 0, 130, 80, 95, 105]
    history = history_frame(spark, "v", numerators, amber=5, red=20)
    rules = cat.validate_rules(cat.normalize_rules(rules_frame(
        spark, [{"rule_id": "v", "rule_behavior": "Variance", "process_days": 3, "amber_threshold": "5",
                 "red_threshold": "20", "threshold_type": "Percent", "numerator_sql": "select 101"}])))
    metrics = evaluate_metrics(spark, rule_metric_requests(rules.drop("error_code"), "needed"))
    days = [dt.date(2024, 1, 3), dt.date(2024, 1, 6), dt.date(2024, 1, 9), dt.date(2024, 1, 20)]
    units = spark.createDataFrame([("v", d, 1000 + i) for i, d in enumerate(days)],
                                  "rule_id string, snapshot_date date, run_seq bigint")
    num = metrics.filter("role = 'numerator'").select("rule_id", F.col("value").alias("n"), F.col("error_code").alias("n_err"))
    batch = units.join(rules.select("rule_id", "process_days", "amber", "red"), "rule_id")
    together = {r["snapshot_date"]: r for r in variance_over_days(batch.join(num, "rule_id"), history).collect()}

    # Day by day with the Spark expression path, feeding each day's result into the next day's history.
    hist = history
    for i, day in enumerate(days):
        warm = variance_warmup(rules, hist, day)
        base = variance_baseline(rules, hist, day)
        bl = warm.select("rule_id", "in_warmup").join(base.select("rule_id", "baseline"), "rule_id", "left")
        one = grade_rules(rules.drop("error_code"), metrics, bl).first()
        got = together[day]
        assert (got["rule_result"], got["result_rag"], got["error_code"]) == (
            one["rule_result"], one["result_rag"], one["error_code"]), day
        if one["error_code"] is None:
            row = history_frame(spark, "v", [one["numerator_result"]], start=day).withColumn("run_seq", F.lit(1000 + i).cast("bigint"))
            hist = hist.unionByName(row)
