"""End-of-day reconciliations between the day's refreshes, runs, results and health.

Each check returns one row: (check, left_count, right_count, is_match); the
set checks also list the keys found on one side only. Day rows are rows dated
``as_of`` with identical rows counted once; names are trimmed, case kept; a
status or result row's table is that of the catalog row with its rule id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragline.functions import trim_ws, utc_date
from ragline.operators.catalog import is_active


def day_rows(df: DataFrame, as_of) -> DataFrame:
    return df.filter(F.col("snapshot_date") == F.lit(as_of).cast("date")).dropDuplicates()


def _count_row(check: str, left: DataFrame, right: DataFrame) -> DataFrame:
    """Compare two one-row counts (column ``n``) as one row, without a join."""
    both = left.select(F.col("n").alias("l"), F.lit(None).cast("bigint").alias("r")).unionByName(
        right.select(F.lit(None).cast("bigint").alias("l"), F.col("n").alias("r"))
    )
    return both.agg(
        F.max("l").cast("bigint").alias("left_count"),
        F.max("r").cast("bigint").alias("right_count"),
    ).select(
        F.lit(check).alias("check"),
        "left_count",
        "right_count",
        (F.col("left_count") == F.col("right_count")).alias("is_match"),
    )


def compare_sets(check: str, left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare two key sets; list keys on one side only as sorted 'a.b.c' strings.

    Both inputs hold distinct keys. A full outer join marks each key's sides;
    the one-sided keys are gathered into sorted arrays.
    """
    l = left.select(*keys).distinct().withColumn("_l", F.lit(True))
    r = right.select(*keys).distinct().withColumn("_r", F.lit(True))
    cond = [l[k].eqNullSafe(r[k]) for k in keys]
    both = l.join(r, cond, "full_outer").select(
        F.when(F.col("_l").isNotNull(), F.concat_ws(".", *[l[k] for k in keys]))
        .otherwise(F.concat_ws(".", *[r[k] for k in keys]))
        .alias("_key"),
        F.col("_l").isNotNull().alias("_in_l"),
        F.col("_r").isNotNull().alias("_in_r"),
    )
    agg = both.agg(
        F.count_if("_in_l").alias("left_count"),
        F.count_if("_in_r").alias("right_count"),
        F.sort_array(F.collect_list(F.when(F.col("_in_l") & ~F.col("_in_r"), F.col("_key")))).alias("left_only"),
        F.sort_array(F.collect_list(F.when(F.col("_in_r") & ~F.col("_in_l"), F.col("_key")))).alias("right_only"),
    )
    return agg.select(
        F.lit(check).alias("check"),
        "left_count",
        "right_count",
        ((F.size("left_only") == 0) & (F.size("right_only") == 0)).alias("is_match"),
        "left_only",
        "right_only",
    )


def _status_tables(status_day: DataFrame, rules: DataFrame) -> DataFrame:
    """Day status rows with the (trimmed) table fields of their catalog rows."""
    return status_day.withColumn("rule_id", trim_ws("rule_id")).join(
        rules.select("rule_id", "status", "data_schema", "data_table", "data_column"), "rule_id"
    )


def recon_refreshed_processed(refresh: DataFrame, run_state: DataFrame, as_of) -> DataFrame:
    """Tables refreshed on the day against tables marked processed."""
    left = refresh.filter(
        (F.col("refreshed_today_flag") == "Y") & (utc_date("refreshed_at") == F.lit(as_of).cast("date"))
    ).select(trim_ws("dataset_id").alias("s"), trim_ws("table_name").alias("t"))
    right = run_state.filter(F.col("table_processed_today") == "Y").select(
        trim_ws("data_schema").alias("s"), trim_ws("data_table").alias("t")
    )
    return compare_sets("refreshed_vs_processed", left, right, ["s", "t"])


def recon_defined_executed(rules: DataFrame, status: DataFrame, as_of) -> DataFrame:
    """Active rules defined on the day's processed tables against rules attempted."""
    day = day_rows(status, as_of).withColumn("rule_id", trim_ws("rule_id"))
    processed = _status_tables(day, rules).select("data_schema", "data_table").distinct()
    defined = (
        rules.filter(is_active())
        .join(processed, ["data_schema", "data_table"], "left_semi")
        .agg(F.count_distinct("rule_id").alias("n"))
    )
    attempted = day.agg(F.count_distinct("rule_id").alias("n"))
    return _count_row("defined_vs_executed", defined, attempted)


def recon_success_results(status: DataFrame, results: DataFrame, as_of) -> DataFrame:
    """Successful attempts on the day against stored result rows."""
    ok = day_rows(status, as_of).filter(F.col("is_successful") == "Y").agg(F.count(F.lit(1)).alias("n"))
    stored = day_rows(results, as_of).agg(F.count(F.lit(1)).alias("n"))
    return _count_row("success_vs_results", ok, stored)


def recon_element_coverage(element_health: DataFrame, rules: DataFrame, status: DataFrame, as_of) -> DataFrame:
    """Columns in the day's column health against columns of attempted active column rules."""
    keys = ["s", "t", "c"]
    left = day_rows(element_health, as_of).select(
        trim_ws("data_schema").alias("s"), trim_ws("data_table").alias("t"), trim_ws("data_column").alias("c")
    )
    attempted = day_rows(status, as_of).select(trim_ws("rule_id").alias("rule_id")).distinct()
    right = (
        rules.filter(is_active() & F.col("data_column").isNotNull())
        .join(attempted, "rule_id", "left_semi")
        .select(F.col("data_schema").alias("s"), F.col("data_table").alias("t"), F.col("data_column").alias("c"))
    )
    return compare_sets("element_coverage", left, right, keys)


def recon_table_coverage(table_health: DataFrame, rules: DataFrame, status: DataFrame, as_of) -> DataFrame:
    """Tables in the day's table health against tables of attempted active table-level rules."""
    left = day_rows(table_health, as_of).select(
        trim_ws("data_schema").alias("s"), trim_ws("data_table").alias("t")
    )
    attempted = day_rows(status, as_of).select(trim_ws("rule_id").alias("rule_id")).distinct()
    right = (
        rules.filter(is_active() & F.col("data_column").isNull())
        .join(attempted, "rule_id", "left_semi")
        .select(F.col("data_schema").alias("s"), F.col("data_table").alias("t"))
    )
    return compare_sets("table_coverage", left, right, ["s", "t"])


def recon_rule_totals(table_health: DataFrame, element_health: DataFrame, results: DataFrame, as_of) -> DataFrame:
    """Rule totals carried by the day's health rows against the day's result rows."""
    tl = day_rows(table_health, as_of).select(F.col("tl_total_rules").alias("rules"))
    el = day_rows(element_health, as_of).select(F.col("total_rules").alias("rules"))
    left = tl.unionByName(el).agg(F.coalesce(F.sum("rules"), F.lit(0)).alias("n"))
    right = day_rows(results, as_of).agg(F.count(F.lit(1)).alias("n"))
    return _count_row("rule_totals", left, right)


def reconciliation_report(checks: list[DataFrame]) -> DataFrame:
    """The checks as rows of (check, left_count, right_count, is_match)."""
    out = None
    for df in checks:
        part = df.select("check", "left_count", "right_count", "is_match")
        out = part if out is None else out.unionByName(part)
    return out
