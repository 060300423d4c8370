"""Latest flags, derived from each table's newest run instead of stored in place.

The latest flag belongs to a table's run, not to a rule: when a rule fails or
is dropped in a table's newest run, its older result is no longer latest.
Each table's newest run is a grouped maximum of ``run_seq`` (partial
aggregation before the shuffle, one row per table after it), joined back to
the rows; no window is partitioned by table, so a table holding a large share
of history does not end up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ragline.functions import grade, trim_ws, worst_of
from ragline.operators.catalog import unique_rules
from ragline.session import run_concurrently

RULE_TABLE_FIELDS = ("data_source", "data_schema", "data_table", "data_column", "catalog_id", "cde_flag")


def rule_tables(rules: DataFrame) -> DataFrame:
    """(rule_id, table and column fields) of trimmed rules whose id is on one catalog row."""
    return unique_rules(rules).select("rule_id", *RULE_TABLE_FIELDS)


def attach_tables(rows: DataFrame, rules: DataFrame, how: str = "inner") -> DataFrame:
    """Give result or status rows the table of their rule, matched by trimmed rule_id."""
    return rows.withColumn("rule_id", trim_ws("rule_id")).join(rule_tables(rules), "rule_id", how)


def _same(keys: Sequence[str]) -> list:
    """Join conditions on keys in which a NULL equals a NULL; sides are named ``rows`` and ``newest``."""
    return [F.col(f"rows.{k}").eqNullSafe(F.col(f"newest.{k}")) for k in keys]


def flag_latest(rows: DataFrame, keys: Sequence[str], flag: str = "is_latest") -> DataFrame:
    """Add ``flag``: 'Y' on rows of their table's largest run_seq, else 'N'.

    A key may have NULL parts: a table without a source or schema is still a table.
    """
    newest = rows.groupBy(*keys).agg(F.max("run_seq").alias("_newest"))
    latest = F.when(F.col("run_seq") == F.col("_newest"), F.lit("Y")).otherwise(F.lit("N"))
    return rows.alias("rows").join(newest.alias("newest"), _same(keys), "left").select("rows.*", latest.alias(flag))


def latest_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Only the rows of each table's largest run_seq."""
    newest = rows.groupBy(*keys).agg(F.max("run_seq").alias("run_seq"))
    return rows.alias("rows").join(newest.alias("newest"), _same([*keys, "run_seq"]), "left_semi")


def latest_rule_snapshot(status: DataFrame, rules: DataFrame) -> DataFrame:
    """Each status row with its derived latest flag (table = trimmed schema and table)."""
    return rule_rows_flagged(status, rules).select("execution_id", "rule_id", "run_seq", "is_latest")


def rule_rows_flagged(rows: DataFrame, rules: DataFrame, status: DataFrame | None = None) -> DataFrame:
    """Result or status rows (all stored columns) with their table and the derived flag in ``is_latest``.

    A table's newest run is the largest run_seq among its rows in ``status`` (default: ``rows``), so
    a run whose rules all failed leaves no result latest. Rows whose rule has no single table are never latest.
    """
    newest = (
        attach_tables(rows if status is None else status, rules)
        .groupBy("data_schema", "data_table")
        .agg(F.max("run_seq").alias("_newest"))
    )
    tables = rule_tables(rules).select("rule_id", "data_schema", "data_table", F.lit(True).alias("_known"))
    keyed = rows.withColumn("rule_id", trim_ws("rule_id")).join(tables, "rule_id", "left")
    latest = F.when(F.col("_known") & (F.col("run_seq") == F.col("_newest")), F.lit("Y")).otherwise(F.lit("N"))
    joined = keyed.alias("rows").join(newest.alias("newest"), _same(["data_schema", "data_table"]), "left")
    return joined.select("rows.*", latest.alias("is_latest")).drop("_known")


HEALTH_KEYS = ("data_source", "data_schema", "data_table")


def latest_health_snapshot(element_health: DataFrame, table_health: DataFrame) -> DataFrame:
    """Every stored health row with its derived latest flag, per health table."""
    element = flag_latest(element_health, HEALTH_KEYS).select(
        F.lit("element").alias("source"), *HEALTH_KEYS, "data_column", "run_seq", "is_latest"
    )
    table = flag_latest(table_health, HEALTH_KEYS).select(
        F.lit("table").alias("source"),
        *HEALTH_KEYS,
        F.lit(None).cast("string").alias("data_column"),
        "run_seq",
        "is_latest",
    )
    return element.unionByName(table)


def latest_flag_audit(
    results: DataFrame,
    status: DataFrame,
    element_health: DataFrame,
    table_health: DataFrame,
    rules: DataFrame,
) -> DataFrame:
    """Per output table, rows whose stored latest flag differs from the derived one."""

    def audit(name: str, flagged: DataFrame, stored_flag: str) -> DataFrame:
        wrong = F.col(stored_flag).isNull() | (F.col(stored_flag) != F.col("is_latest"))
        return flagged.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(wrong).alias("wrong_flags"),
        ).select(F.lit(name).alias("output_table"), "rows", "wrong_flags")

    return (
        audit("rule_results", rule_rows_flagged(results, rules, status), "is_latest_snapshot_flag")
        .unionByName(audit("execution_status", rule_rows_flagged(status, rules), "is_latest_snapshot_flag"))
        .unionByName(audit("element_health", flag_latest(element_health, HEALTH_KEYS), "is_latest_snapshot"))
        .unionByName(audit("table_health", flag_latest(table_health, HEALTH_KEYS), "is_latest_snapshot"))
    )


def with_right_flags(rows: DataFrame, status: DataFrame, rules: DataFrame) -> DataFrame:
    """Result or status rows as stored, but for their latest flag, which is derived."""
    flagged = rule_rows_flagged(rows.withColumn("_stored_id", F.col("rule_id")), rules, status)
    right = {"is_latest_snapshot_flag": F.col("is_latest"), "rule_id": F.col("_stored_id")}
    return flagged.withColumns(right).select(*rows.columns)


def rewrite_latest_flags(rows: DataFrame, status: DataFrame, rules: DataFrame, path: str) -> None:
    """Write the whole history of result or status rows anew, partitioned by day, with right latest flags."""
    with_right_flags(rows, status, rules).write.partitionBy("snapshot_date").parquet(path)


def _grade_of_counts(red: str, amber: str) -> Column:
    return F.when(F.col(red) > 0, F.lit("Red")).when(F.col(amber) > 0, F.lit("Amber")).otherwise(F.lit("Green"))


def _regraded(name: str, rows: DataFrame) -> DataFrame:
    """Rows of one stored output with every grade derived from the values beside it."""
    if name == "rule_results":
        return rows.withColumn("result_rag", grade("rule_result", "amber_threshold", "red_threshold"))
    if name == "element_health":
        return rows.withColumn("data_element_rag", _grade_of_counts("red_rules", "amber_rules"))
    if name == "table_health":
        counted = F.col("tl_green_rules").isNotNull() & F.col("tl_amber_rules").isNotNull() & F.col("tl_red_rules").isNotNull()
        load = F.when(counted, _grade_of_counts("tl_red_rules", "tl_amber_rules")).otherwise(F.col("table_load_health"))
        overall = F.when(F.col("table_load_health").isNull(), F.col("data_element_table_health")).otherwise(
            worst_of("data_element_table_health", "table_load_health"))
        return rows.withColumn("table_load_health", load).withColumn("overall_table_health", overall)
    return rows


GRADES_OF = {
    "rule_results": ["result_rag"],
    "execution_status": [],
    "element_health": ["data_element_rag"],
    "table_health": ["table_load_health", "overall_table_health"],
}


def repair_history(outputs: dict[str, DataFrame], rules: DataFrame, folder: str) -> DataFrame:
    """Write the stored outputs anew, whole, with right latest flags and grades and no repeated rows.

    Each goes to its own folder in ``folder``, partitioned by day. Returns, per output and day, the
    rows read and written and how many of those read had a wrong flag or grade. Repairing a
    repaired history changes nothing.
    """

    def repair(name: str, rows: DataFrame) -> DataFrame:
        flag = "is_latest_snapshot_flag" if "is_latest_snapshot_flag" in rows.columns else "is_latest_snapshot"
        stored = rows.withColumn("_was", F.struct(flag, *GRADES_OF[name]))
        if flag == "is_latest_snapshot_flag":
            flagged = with_right_flags(stored, outputs["execution_status"], rules)
        else:
            flagged = flag_latest(stored, HEALTH_KEYS).withColumn(flag, F.col("is_latest")).drop("is_latest")
        right = _regraded(name, flagged)
        path = f"{folder}/{name}"
        right.select(*rows.columns).distinct().write.partitionBy("snapshot_date").parquet(path)

        same_grades = F.lit(True)
        for column in GRADES_OF[name]:
            same_grades &= F.col(column).eqNullSafe(F.col(f"_was.{column}"))
        read = right.select("snapshot_date", F.lit(1).alias("read"), F.lit(0).alias("written"),
                            (~F.col(flag).eqNullSafe(F.col(f"_was.{flag}"))).alias("flag"), (~same_grades).alias("grades"))
        written = rows.sparkSession.read.schema(rows.schema).parquet(path).select(
            "snapshot_date", F.lit(0), F.lit(1), F.lit(False), F.lit(False))
        return read.union(written).groupBy(F.lit(name).alias("output_table"), "snapshot_date").agg(
            F.sum("read").alias("rows_read"), F.sum("written").alias("rows_written"),
            F.count_if("flag").alias("flags_changed"), F.count_if("grades").alias("grades_changed"))

    reports = run_concurrently(*[lambda n=n, r=r: repair(n, r) for n, r in outputs.items()])
    return reduce(DataFrame.union, reports)
