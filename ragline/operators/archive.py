"""Keeping the stored run history small without changing what is read from it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ragline.functions import trim_ws
from ragline.operators.snapshot import HEALTH_KEYS, flag_latest, rule_rows_flagged
from ragline.operators.variance import HISTORY_ORDER, newest_history
from ragline.session import run_concurrently


def _with_baseline_need(results: DataFrame, variance_rules: DataFrame, as_of) -> DataFrame:
    """Result rows with ``_averaged``: whether the rule's baseline on ``as_of`` needs them.

    One row per rule says where its baseline starts. A rule in warm-up has no such place and needs all rows.
    """
    starts = newest_history(variance_rules, results, as_of).where("_rank = process_days").select(
        "rule_id", F.struct(*HISTORY_ORDER).alias("_start"))
    marks = variance_rules.select("rule_id").join(starts, "rule_id", "left").select(
        F.col("rule_id").alias("_rule"), "_start", F.lit(True).alias("_varies"))
    averaged = F.col("_varies") & (F.col("_start").isNull() | (F.struct(*HISTORY_ORDER) >= F.col("_start")))
    return results.join(marks, trim_ws("rule_id") == F.col("_rule"), "left").select(
        *results.columns, F.coalesce(averaged, F.lit(False)).alias("_averaged"))


def archive_history(outputs: dict[str, DataFrame], rules: DataFrame, variance_rules: DataFrame, as_of, keep_days: int, folder: str) -> DataFrame:
    """Split each stored output into rows to keep and rows to archive.

    Rows more than ``keep_days`` days older than ``as_of`` are archived, but for those of each table's newest run and
    those that a Variance baseline on ``as_of`` needs. Each output is written once, to ``archived=false`` and
    ``archived=true`` in its own folder in ``folder``, by day. Returns the rows of both kinds per output and
    day. Repeated rows stay together, and archiving the kept rows again archives nothing.
    """
    old = F.col("snapshot_date") < F.date_sub(F.lit(as_of).cast("date"), keep_days)

    def flagged(name: str, rows: DataFrame) -> tuple[DataFrame, Column]:
        latest = F.col("is_latest") == "Y"
        if name in ("element_health", "table_health"):
            return flag_latest(rows, HEALTH_KEYS), latest
        if name == "execution_status":
            return rule_rows_flagged(rows.withColumn("_stored_id", F.col("rule_id")), rules), latest
        marked = _with_baseline_need(rows, variance_rules, as_of).withColumn("_stored_id", F.col("rule_id"))
        return rule_rows_flagged(marked, rules, outputs["execution_status"]), latest | F.col("_averaged")

    def split(name: str, rows: DataFrame) -> DataFrame:
        judged, needed = flagged(name, rows)
        if "_stored_id" in judged.columns:  # ids are matched without white space, and stored as they were
            judged = judged.withColumn("rule_id", F.col("_stored_id"))
        judged = judged.select(*rows.columns, (old & ~needed).alias("archived"))
        judged.write.partitionBy("archived", "snapshot_date").parquet(f"{folder}/{name}")
        written = rows.sparkSession.read.schema(judged.schema).parquet(f"{folder}/{name}")
        return written.groupBy(F.lit(name).alias("output_table"), "snapshot_date").agg(
            F.count_if(~F.col("archived")).alias("rows_kept"), F.count_if("archived").alias("rows_archived"))

    return reduce(DataFrame.union, run_concurrently(*[lambda n=n, r=r: split(n, r) for n, r in outputs.items()]))
