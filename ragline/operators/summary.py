"""Run summaries: rules attempted, succeeded and failed, per table and in total.

"Succeeded" means ran without error; a Red grade is a success.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragline.functions import trim_ws
from ragline.operators.catalog import first_rule_rows


def day_attempts(status: DataFrame, rules: DataFrame, as_of) -> DataFrame:
    """The day's distinct status rows with the table of the rule's first catalog row.

    ``rules`` are trimmed catalog rows carrying ``catalog_row`` (file order).
    Attempts whose rule is not in the catalog are dropped.
    """
    day = (
        status.filter(F.col("snapshot_date") == F.lit(as_of).cast("date"))
        .dropDuplicates()
        .withColumn("rule_id", trim_ws("rule_id"))
    )
    tables = first_rule_rows(rules).select("rule_id", "data_schema", "data_table")
    return day.join(tables, "rule_id")


def execution_summary(attempts: DataFrame) -> DataFrame:
    """Per schema and table: rules attempted, succeeded and failed."""
    ok = F.col("is_successful") == "Y"
    return attempts.groupBy("data_schema", "data_table").agg(
        F.count(F.lit(1)).alias("rules_attempted"),
        F.count_if(ok).alias("rules_succeeded"),
        F.count_if(~F.coalesce(ok, F.lit(False))).alias("rules_failed"),
    )


def execution_totals(summary: DataFrame) -> DataFrame:
    """One row: tables, and the sums of attempted, succeeded and failed (0 when empty)."""
    return summary.agg(
        F.count(F.lit(1)).alias("tables"),
        F.coalesce(F.sum("rules_attempted"), F.lit(0)).cast("bigint").alias("rules_attempted"),
        F.coalesce(F.sum("rules_succeeded"), F.lit(0)).cast("bigint").alias("rules_succeeded"),
        F.coalesce(F.sum("rules_failed"), F.lit(0)).cast("bigint").alias("rules_failed"),
    )


def run_summary_report(summary: DataFrame) -> DataFrame:
    """Table rows plus one total row with NULL schema and table, as sent in the run notice."""
    per_table = summary.select(
        "data_schema",
        "data_table",
        F.lit(None).cast("bigint").alias("tables"),
        "rules_attempted",
        "rules_succeeded",
        "rules_failed",
    )
    total = execution_totals(summary).select(
        F.lit(None).cast("string").alias("data_schema"),
        F.lit(None).cast("string").alias("data_table"),
        "tables",
        "rules_attempted",
        "rules_succeeded",
        "rules_failed",
    )
    return per_table.unionByName(total)
