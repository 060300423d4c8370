"""Variance rules: grade the change of today's number from the average of recent runs.

History is the stored results of the same rule before the run's day. The window
length N counts rows, not days, so same-day reruns count and gaps do not.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ragline.functions import grade, r2, trim_ws
from ragline.session import ship_by_value

# Newest first: the order in which history rows enter a rule's window.
HISTORY_ORDER = ("snapshot_date", "run_seq", "execution_start", "execution_id")


def history_before(results: DataFrame, as_of) -> DataFrame:
    """Distinct stored results dated before ``as_of`` (identical rows count once)."""
    return (
        results.filter(F.col("snapshot_date") < F.lit(as_of).cast("date"))
        .dropDuplicates()
        .withColumn("rule_id", trim_ws("rule_id"))
    )


def variance_warmup(variance_rules: DataFrame, results: DataFrame, as_of) -> DataFrame:
    """(rule_id, process_days, history_rows, in_warmup) for each Variance rule.

    The count is a grouped aggregate with map-side partial counts, so a rule
    with a very long history costs no more than any other.
    """
    counts = (
        history_before(results, as_of)
        .join(variance_rules.select("rule_id"), "rule_id", "left_semi")
        .groupBy("rule_id")
        .agg(F.count(F.lit(1)).alias("history_rows"))
    )
    return (
        variance_rules.select("rule_id", "process_days")
        .join(counts, "rule_id", "left")
        .withColumn("history_rows", F.coalesce("history_rows", F.lit(0)).cast("bigint"))
        .withColumn("in_warmup", F.col("history_rows") < F.col("process_days"))
    )


def newest_history(variance_rules: DataFrame, results: DataFrame, as_of) -> DataFrame:
    """Each rule's newest N history rows, N being its window length, with their ``_rank`` from the newest.

    Ranking uses one window for all rules; a literal bound on the rank, the longest window, lets Spark keep only the top
    rows of each rule in every partition before the shuffle, so even a rule
    holding a third of all history only ships its newest N rows.
    """
    max_window = int(variance_rules.agg(F.max("process_days")).first()[0] or 0)
    order = [F.col(c).desc() for c in HISTORY_ORDER]
    ranked = (
        history_before(results, as_of)
        .join(variance_rules.select("rule_id"), "rule_id", "left_semi")
        .select("rule_id", "numerator_result", *HISTORY_ORDER)
        .withColumn("_rank", F.row_number().over(Window.partitionBy("rule_id").orderBy(*order)))
        .filter(F.col("_rank") <= F.lit(max_window))
    )
    return ranked.join(variance_rules.select("rule_id", "process_days"), "rule_id").filter(F.col("_rank") <= F.col("process_days"))


def variance_baseline(variance_rules: DataFrame, results: DataFrame, as_of) -> DataFrame:
    """(rule_id, rows_used, baseline): r2 of the mean of each rule's newest N numerators.

    Rules still in warm-up are left out.
    """
    return (
        newest_history(variance_rules, results, as_of)
        .groupBy("rule_id", "process_days")
        .agg(F.count(F.lit(1)).alias("_rows"), F.avg("numerator_result").alias("_mean"))
        .filter(F.col("_rows") >= F.col("process_days"))
        .select(
            "rule_id",
            F.col("process_days").cast("bigint").alias("rows_used"),
            r2("_mean").alias("baseline"),
        )
    )


def variance_change(n, b):
    """r2(100 * |n - b| / b): the graded value of a Variance rule."""
    return r2(F.lit(100.0) * F.abs(n - b) / b)


def history_positions(rows: DataFrame) -> DataFrame:
    """Add ``_pos``: each row's 0-based place in its rule's history, oldest first.

    Computed without ordering a rule's whole history in one task: rows are
    ordered within their (rule, day), and each day's offset is a running sum
    over one row per (rule, day).
    """
    in_day = Window.partitionBy("rule_id", "snapshot_date").orderBy(
        F.col("run_seq").asc(), F.col("execution_start").asc(), F.col("execution_id").asc()
    )
    days = rows.groupBy("rule_id", "snapshot_date").agg(F.count(F.lit(1)).alias("_day_rows"))
    before = Window.partitionBy("rule_id").orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, -1)
    offsets = days.select(
        "rule_id", "snapshot_date", F.coalesce(F.sum("_day_rows").over(before), F.lit(0)).alias("_offset")
    )
    return (
        rows.withColumn("_in_day", F.row_number().over(in_day) - 1)
        .join(offsets, ["rule_id", "snapshot_date"])
        .withColumn("_pos", F.col("_offset") + F.col("_in_day"))
        .drop("_offset", "_in_day")
    )


def variance_history_backfill(variance_rules: DataFrame, results: DataFrame) -> DataFrame:
    """Replay every stored Variance result against the N rows before it.

    ``variance_rules`` are trimmed, uniquely identified Variance rules with
    valid thresholds and N. For each stored row (identical rows once) the
    expected result is that of a run made right after the rows before it;
    ``agrees`` compares it with what was stored.

    A rule's history is cut into blocks of N positions, and each row is copied
    into its own block and the next. The N rows before a row then lie in its
    block, so one window per block averages them, and a rule with a huge
    history is spread over many blocks instead of one task.
    """
    rows = history_positions(
        results.dropDuplicates()
        .withColumn("rule_id", trim_ws("rule_id"))
        .join(variance_rules.select("rule_id", "process_days"), "rule_id")
    ).withColumn(
        "_block",
        F.when(F.col("process_days") > 0, F.floor(F.col("_pos") / F.col("process_days"))).otherwise(F.col("_pos")),
    )
    # A frame's length must be a literal: one frame for each window length in the catalog.
    lengths = sorted(r[0] for r in variance_rules.select("process_days").filter("process_days > 0").distinct().collect())
    in_block = Window.partitionBy("rule_id", "_in").orderBy("_pos")
    means = [
        F.when(F.col("process_days") == n, F.avg("numerator_result").over(in_block.rowsBetween(-n, -1))) for n in lengths
    ]
    averaged = (
        rows.withColumn("_in", F.explode(F.array(F.col("_block"), F.col("_block") + 1)))
        .withColumn("_mean", F.coalesce(*means, F.lit(None).cast("double")))
        .filter(F.col("_in") == F.col("_block"))
    )
    b = r2(F.col("_mean"))
    in_warmup = F.col("_pos") < F.col("process_days")
    graded = (
        averaged.withColumn(
            "expected_result",
            F.when(in_warmup, F.lit(None).cast("double")).when(b != 0, variance_change(F.col("numerator_result"), b)),
        )
        .withColumn(
            "expected_rag",
            F.when(in_warmup, F.lit("Green")).otherwise(grade("expected_result", "amber_threshold", "red_threshold")),
        )
    )
    return graded.select(
        "execution_id",
        "rule_id",
        "expected_result",
        "expected_rag",
        (
            F.col("rule_result").eqNullSafe(F.col("expected_result"))
            & F.col("result_rag").eqNullSafe(F.col("expected_rag"))
        ).alias("agrees"),
    )


DAYS_OUTCOME_SCHEMA = (
    "rule_id string, run_seq bigint, snapshot_date date, numerator_result double,"
    " denominator_result double, rule_result double, result_rag string, error_code string"
)


def _grade_days(pdf):
    """Grade one Variance rule on each of its run days, oldest first (runs inside a task).

    Rows of kind 'h' are the stored history rows that can enter a window, rows
    of kind 'u' the run units with this run's metric and their full count of
    earlier stored rows. Each successful unit becomes history for the units
    after it, exactly as if the days had run one after another.
    """
    import math

    import numpy as np
    import pandas as pd

    def r2(x: float) -> float:
        return float(np.rint(x * 100.0) / 100.0)

    hist = pdf[pdf["kind"] == "h"].sort_values(["snapshot_date", "run_seq", "execution_start", "execution_id"])
    units = pdf[pdf["kind"] == "u"].sort_values(["snapshot_date", "run_seq"])
    past = [
        (d, s, v)
        for d, s, v in zip(hist["snapshot_date"], hist["run_seq"], hist["numerator_result"])
    ]
    out = []
    made: list = []
    for u in units.itertuples(index=False):
        day, n, window = u.snapshot_date, u.n, int(u.process_days)
        before = [p for p in past if p[0] < day]
        earlier = int(u.hist_before) + sum(1 for p in made if p[0] < day)
        row = dict(rule_id=u.rule_id, run_seq=u.run_seq, snapshot_date=day, numerator_result=None,
                   denominator_result=None, rule_result=None, result_rag=None, error_code=None)
        n_missing = n is None or (isinstance(n, float) and math.isnan(n))
        if isinstance(u.n_err, str):
            row["error_code"] = u.n_err
        elif n_missing:
            row["error_code"] = "NULL_NUMERATOR"
        elif earlier < window:
            row.update(numerator_result=n, result_rag="Green")
        else:
            newest = sorted(before, key=lambda p: (p[0], p[1]))[-window:]
            values = [v for _, _, v in newest if v is not None and not (isinstance(v, float) and math.isnan(v))]
            b = r2(sum(values) / len(values)) if values else None
            if b is None:
                row["error_code"] = "BASELINE_NULL"
            elif b == 0:
                row["error_code"] = "BASELINE_ZERO"
            else:
                value = r2(100.0 * abs(n - b) / b)
                rag = "Red" if value >= u.red else ("Amber" if value >= u.amber else "Green")
                row.update(numerator_result=n, denominator_result=b, rule_result=value, result_rag=rag)
        if row["error_code"] is None:
            past.append((day, u.run_seq, n))
            made.append((day, u.run_seq, n))
        out.append(row)
    return pd.DataFrame(out, columns=[c.split()[0] for c in DAYS_OUTCOME_SCHEMA.split(",")])


def variance_over_days(units: DataFrame, history: DataFrame) -> DataFrame:
    """Grade Variance rules run on several days at once, each day seeing the days before it.

    ``units`` has one row per rule and run day: rule_id, run_seq,
    snapshot_date, process_days, amber, red, n (the metric) and n_err.
    Only stored history that can enter some day's window is shipped to a
    rule's group: for each run day, the N newest rows before it (found by
    position ranges, so a rule's history is never ordered in one task). Each
    unit also carries its full count of earlier rows for the warm-up test.
    A group is therefore bounded by (run days x N); the days of one rule are
    graded in order inside one task.
    """
    rules = units.select("rule_id").distinct()
    rows = history_positions(results_distinct(history).join(rules, "rule_id", "left_semi"))
    per_day = rows.groupBy("rule_id", "snapshot_date").agg(F.count(F.lit(1)).alias("_n_day"))
    unit_days = units.select("rule_id", F.col("snapshot_date").alias("_unit_day"), "process_days")
    before = (
        unit_days.join(per_day, "rule_id", "left")
        .groupBy("rule_id", "_unit_day", "process_days")
        .agg(F.coalesce(F.sum(F.when(F.col("snapshot_date") < F.col("_unit_day"), F.col("_n_day"))), F.lit(0))
             .alias("_before"))
    )
    ranges = before.select(
        "rule_id",
        (F.col("_before") - F.col("process_days")).alias("_lo"),
        (F.col("_before") - F.lit(1)).alias("_hi"),
    )
    hist_cols = ["rule_id", "snapshot_date", "run_seq", "execution_start", "execution_id", "numerator_result"]
    needed = (
        rows.join(ranges, (rows["rule_id"] == ranges["rule_id"]) & rows["_pos"].between(ranges["_lo"], ranges["_hi"]))
        # A row that several run days need comes once; different rows may share every key but their place.
        .select(*[rows[c] for c in hist_cols], rows["_pos"])
        .dropDuplicates(["rule_id", "_pos"])
    )
    hist = needed.select(
        *hist_cols,
        F.lit("h").alias("kind"),
        *[F.lit(None).cast(t).alias(c) for c, t in (("process_days", "int"), ("amber", "bigint"),
                                                   ("red", "bigint"), ("n", "double"), ("n_err", "string"),
                                                   ("hist_before", "bigint"))],
    )
    unit_rows = units.join(
        before.select("rule_id", F.col("_unit_day").alias("snapshot_date"), F.col("_before").alias("hist_before")),
        ["rule_id", "snapshot_date"],
    ).select(
        "rule_id", "snapshot_date", "run_seq",
        F.lit(None).cast("timestamp").alias("execution_start"),
        F.lit(None).cast("string").alias("execution_id"),
        F.lit(None).cast("double").alias("numerator_result"),
        F.lit("u").alias("kind"),
        F.col("process_days").cast("int"), "amber", "red", "n", "n_err",
        F.col("hist_before").cast("bigint"),
    )
    ship_by_value(sys.modules[__name__])
    return hist.unionByName(unit_rows).groupBy("rule_id").applyInPandas(_grade_days, DAYS_OUTCOME_SCHEMA)


def results_distinct(results: DataFrame) -> DataFrame:
    """Distinct stored results with trimmed rule ids."""
    return results.dropDuplicates().withColumn("rule_id", trim_ws("rule_id"))
