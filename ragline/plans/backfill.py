"""Results for days on which a rule didn't run, measured as its tables stood then.

A Variance rule that is new or was broken has no results to compare with. The monitored tables that
record when each row was loaded can still show what they held on a past day, so the missing results can be made up for.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragline.functions import trim_ws, utc_date
from ragline.operators.checks import grade_rules
from ragline.operators.metrics import evaluate_metrics, rule_metric_requests
from ragline.operators.outputs import build_result_rows
from ragline.session import cut_lineage
from ragline.sources.store import RunStore
from ragline.sources.tables import TableFolder

# Monitored tables with a column that tells when a row was loaded.
LOADED = {"stg_orders": "loaded_at", "dw_orders": "load_date"}


def missing_days(variance_rules: DataFrame, results: DataFrame, as_of) -> DataFrame:
    """(rule_id, snapshot_date): days in a rule's window before ``as_of`` without a stored result."""
    last = F.date_sub(F.lit(str(as_of)).cast("date"), 1)
    window = F.explode(F.sequence(F.date_sub(last, F.col("process_days") - 1), last))
    days = variance_rules.where("process_days > 0").select("rule_id", window.alias("snapshot_date"))
    known = results.select(trim_ws("rule_id").alias("rule_id"), "snapshot_date").distinct()
    return days.join(known, ["rule_id", "snapshot_date"], "left_anti")


def fill_missing_results(tables: TableFolder, store: RunStore, variance_rules: DataFrame, as_of) -> DataFrame:
    """Measure the missing days of valid Variance rules, append the results to the store, and return every measurement.

    On a day, the tables in ``LOADED`` hold only rows loaded by then, and the clock of rule SQL stands on that day.
    Returns rule_id, snapshot_date, numerator_result and error_code. Stored results are left as they are.
    """
    rules = cut_lineage(variance_rules)
    due = cut_lineage(missing_days(rules, store.read("rule_results"), as_of))
    days = sorted(r[0] for r in due.select("snapshot_date").distinct().collect())
    if not days:
        return due.select("*", F.lit(None).cast("double").alias("numerator_result"), F.lit(None).cast("string").alias("error_code"))
    sql = tables.rule_session()
    whole = {name: sql.table(name) for name in LOADED if name in tables.names}
    measured = []
    for day in days:
        for name, rows in whole.items():
            loaded = F.col(LOADED[name])
            loaded = loaded if rows.schema[LOADED[name]].dataType.typeName() == "date" else utc_date(loaded)
            rows.where(loaded <= F.lit(day)).createOrReplaceTempView(name)
        today = rules.join(due.where(F.col("snapshot_date") == F.lit(day)), "rule_id")
        requests = rule_metric_requests(today, "needed").withColumn("as_of", F.lit(day))
        measured.append(evaluate_metrics(sql, requests).withColumn("snapshot_date", F.lit(day)))
    metrics = cut_lineage(reduce(DataFrame.unionAll, measured))

    # A first result is one in warm-up: it has a number, but nothing to be compared with.
    warm = rules.select("rule_id", F.lit(True).alias("in_warmup"), F.lit(None).cast("double").alias("baseline"))
    keys = ("rule_id", "snapshot_date")
    graded = grade_rules(rules.join(due, "rule_id"), metrics, warm, keys=keys)
    free = store.next_run_seqs(days)
    runs = store.spark.createDataFrame(list(free.items()), "snapshot_date date, run_seq bigint")
    rows = cut_lineage(build_result_rows(graded.join(runs, "snapshot_date"), rules, F.col("snapshot_date"), "run_seq"))
    if store.write_output("rule_results", rows):
        store.commit(runs)
    return graded.select(*keys, "numerator_result", "error_code")
