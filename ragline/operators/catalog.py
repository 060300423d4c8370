"""The rule catalog: trimming, validation, active rules and labels.

The catalog is kept by hand, so every text field except the SQL is trimmed
before use, and each rule gets the first validation error that applies. A
rule with an error is reported, never run, and never stops the other rules.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ragline.functions import parse_threshold, trim_columns, trim_ws
from ragline.schemas import CATALOG_TEXT_FIELDS

# Validation error codes, in the order they are tested; the first that applies wins.
DUPLICATE_RULE_ID = "DUPLICATE_RULE_ID"
THRESHOLD_INVALID = "THRESHOLD_INVALID"
THRESHOLD_ORDER = "THRESHOLD_ORDER"
PROCESS_DAYS_MISSING = "PROCESS_DAYS_MISSING"
DENOMINATOR_SQL_MISSING = "DENOMINATOR_SQL_MISSING"
THRESHOLD_TYPE_MISSING = "THRESHOLD_TYPE_MISSING"


def normalize_rules(catalog: DataFrame) -> DataFrame:
    """Trim every catalog text field except the SQL; one output row per input row."""
    present = [c for c in CATALOG_TEXT_FIELDS if c in catalog.columns]
    return trim_columns(catalog, present)


def is_standard(behavior: Column | str = "rule_behavior") -> Column:
    b = F.col(behavior) if isinstance(behavior, str) else behavior
    return F.coalesce(b == "Standard", F.lit(False))


def is_variance(behavior: Column | str = "rule_behavior") -> Column:
    b = F.col(behavior) if isinstance(behavior, str) else behavior
    return F.coalesce(b == "Variance", F.lit(False))


def is_point_to_point(behavior: Column | str = "rule_behavior") -> Column:
    """Any behaviour other than exactly 'Standard' or 'Variance', NULL included."""
    return ~is_standard(behavior) & ~is_variance(behavior)


def is_count_type(threshold_type: Column | str = "threshold_type") -> Column:
    t = F.col(threshold_type) if isinstance(threshold_type, str) else threshold_type
    return F.coalesce(F.lower(t) == "count", F.lit(False))


def rule_level(data_column: Column | str = "data_column") -> Column:
    """'Table' when a rule names no column, else 'Data Element' (blank still names one)."""
    c = F.col(data_column) if isinstance(data_column, str) else data_column
    return F.when(c.isNull(), F.lit("Table")).otherwise(F.lit("Data Element"))


def check_kind() -> Column:
    """Which check a valid rule runs, chosen by behaviour and threshold type."""
    count = is_count_type()
    return (
        F.when(is_standard() & count, F.lit("standard_count"))
        .when(is_standard(), F.lit("standard_percent"))
        .when(is_variance(), F.lit("variance"))
        .when(count, F.lit("p2p_count"))
        .otherwise(F.lit("p2p_percent"))
    )


def validate_rules(rules: DataFrame) -> DataFrame:
    """Add ``amber``, ``red`` (parsed thresholds) and ``error_code`` to trimmed rules.

    A rule id used on more than one catalog row is rejected on every row, since
    its rows cannot be told apart by id in results and history.
    """
    dup_ids = (
        rules.groupBy("rule_id")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .filter(F.col("_rows") > 1)
        .select("rule_id", F.lit(True).alias("_dup"))
    )
    amber = parse_threshold("amber_threshold")
    red = parse_threshold("red_threshold")
    flagged = rules.join(dup_ids, "rule_id", "left").withColumns({"amber": amber, "red": red})
    # A Standard rule with no threshold type is left to THRESHOLD_TYPE_MISSING:
    # the comparison is NULL there, so this test does not fire.
    needs_denominator = is_point_to_point() | (
        is_standard() & ~(F.lower(F.col("threshold_type")) == "count")
    )
    error = (
        F.when(F.col("_dup"), F.lit(DUPLICATE_RULE_ID))
        .when(F.col("amber").isNull() | F.col("red").isNull(), F.lit(THRESHOLD_INVALID))
        .when(F.col("amber") > F.col("red"), F.lit(THRESHOLD_ORDER))
        .when(is_variance() & F.col("process_days").isNull(), F.lit(PROCESS_DAYS_MISSING))
        .when(needs_denominator & F.col("denominator_sql").isNull(), F.lit(DENOMINATOR_SQL_MISSING))
        .when(~is_variance() & F.col("threshold_type").isNull(), F.lit(THRESHOLD_TYPE_MISSING))
    )
    return flagged.withColumn("error_code", error).drop("_dup")


def is_active(status: Column | str = "status") -> Column:
    s = F.col(status) if isinstance(status, str) else status
    return F.coalesce(s == "Active", F.lit(False))


def tables_frame(spark, tables: Iterable[tuple[str, str]]) -> DataFrame:
    """A small DataFrame of (data_schema, data_table) pairs."""
    rows = [(s, t) for s, t in tables]
    return spark.createDataFrame(rows, "data_schema string, data_table string")


def active_rules(rules: DataFrame, tables: DataFrame | None = None) -> DataFrame:
    """Trimmed rules whose status is exactly 'Active' and whose table is in ``tables``.

    ``tables`` holds (data_schema, data_table) pairs; None keeps every table.
    Repeated catalog rows are kept.
    """
    kept = rules.filter(is_active())
    if tables is not None:
        kept = kept.join(tables.dropDuplicates(["data_schema", "data_table"]),
                         ["data_schema", "data_table"], "left_semi")
    return kept


def unique_rules(rules: DataFrame) -> DataFrame:
    """Trimmed rules whose id appears on exactly one catalog row."""
    once = rules.groupBy("rule_id").agg(F.count(F.lit(1)).alias("_rows")).filter("_rows = 1")
    return rules.join(once.select("rule_id"), "rule_id", "left_semi")


def first_rule_rows(rules: DataFrame, *per: str) -> DataFrame:
    """One row per rule id (and columns ``per``): its first row in catalog file order (needs ``catalog_row``)."""
    first = rules.groupBy("rule_id", *per).agg(F.min("catalog_row").alias("catalog_row"))
    return rules.join(first, ["rule_id", *per, "catalog_row"], "left_semi")


def table_id_lookup(rules: DataFrame) -> DataFrame:
    """The smallest catalog id on each table's table-level rules, any status."""
    return (
        rules.filter(F.col("data_column").isNull() & F.col("catalog_id").isNotNull())
        .groupBy("data_source", "data_schema", "data_table")
        .agg(F.min("catalog_id").alias("table_id"))
    )


def catalog_ingest(rules_raw: DataFrame) -> DataFrame:
    """Trim and validate every catalog row, with its parsed thresholds and active flag."""
    checked = validate_rules(normalize_rules(rules_raw))
    return checked.withColumn("is_active", F.when(is_active(), F.lit("Y")).otherwise(F.lit("N")))


def write_ingested(ingested: DataFrame, valid_path: str, quarantine_path: str) -> None:
    """Write valid rules as the normalised catalog and invalid ones, with their code, to a quarantine.

    The user's catalog is only read, never rewritten.
    """
    ingested.filter(F.col("error_code").isNull()).drop("error_code").write.mode("overwrite").parquet(valid_path)
    ingested.filter(F.col("error_code").isNotNull()).write.mode("overwrite").parquet(quarantine_path)


def trimmed_rule_id(c: str = "rule_id") -> Column:
    return trim_ws(c)


def catalog_coverage(rules: DataFrame, present: dict[str, list[str]]) -> DataFrame:
    """Columns that active rules watch beside those that the monitored tables have.

    ``present`` gives each table's columns; no rows are read. ``state`` is watched, unwatched,
    missing_column or, where the whole table is absent, missing_table.
    """
    spark = rules.sparkSession
    columns = spark.createDataFrame([(t, c) for t, names in present.items() for c in names], "data_table string, data_column string")
    watched = is_active() & F.col("data_column").isNotNull()
    both = rules.filter(watched).select("data_table", "data_column", "rule_id", F.lit(False).alias("present")).unionByName(
        columns.select("*", F.lit(None).cast("string").alias("rule_id"), F.lit(True).alias("present")))
    there = F.coalesce(F.col("data_table").isin(list(present)), F.lit(False))
    state = (
        F.when(F.col("present") & (F.col("active_rules") > 0), F.lit("watched"))
        .when(F.col("present"), F.lit("unwatched"))
        .when(there, F.lit("missing_column"))
        .otherwise(F.lit("missing_table"))
    )
    return both.groupBy("data_table", "data_column").agg(
        F.count_distinct("rule_id").alias("active_rules"), F.max("present").alias("present")
    ).select("data_table", "data_column", "active_rules", state.alias("state"))
