"""Checks on the monitored order tables: staging against the warehouse copy, and staging profiles.

These are the point-to-point and completeness checks a rule's SQL typically
expresses, written as DataFrame jobs that report the offending keys rather
than one number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ragline.functions import r2, trim_ws, utc_date

_MICROS_PER_HOUR = 3_600_000_000


def stg_dw_missing_orders(stg: DataFrame, dw: DataFrame) -> DataFrame:
    """Order ids found in only one of staging and warehouse, with their row count there.

    Each side is first reduced to one row per id (partial counts before the
    shuffle), then the two are matched with one full outer join.
    """
    s = stg.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.count(F.lit(1)).alias("s_rows"))
    d = dw.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.count(F.lit(1)).alias("d_rows"))
    both = s.join(d, "order_id", "full_outer")
    return both.filter(F.col("s_rows").isNull() | F.col("d_rows").isNull()).select(
        "order_id",
        F.when(F.col("d_rows").isNull(), F.lit("staged_only")).otherwise(F.lit("warehouse_only")).alias("side"),
        F.coalesce("s_rows", "d_rows").alias("rows"),
    )


def _valid_amount():
    a = F.col("total_amount")
    return a.isNotNull() & ~F.isnan(a)


def stg_dw_amount_mismatch(stg: DataFrame, dw: DataFrame) -> DataFrame:
    """Orders present on both sides where no staged amount equals any warehouse amount.

    NULL and NaN amounts never match. Both tables are read once and grouped by
    (order, amount), then by order, with partial aggregation before each
    shuffle, so no order's rows are paired with each other.
    """
    def side(df: DataFrame, staged: bool) -> DataFrame:
        return df.filter(F.col("order_id").isNotNull()).select(
            "order_id", F.when(_valid_amount(), F.col("total_amount")).alias("amount"), F.lit(staged).alias("staged")
        )

    amounts = (
        side(stg, True)
        .unionByName(side(dw, False))
        .groupBy("order_id", "amount")
        .agg(F.bool_or("staged").alias("in_stg"), F.bool_or(~F.col("staged")).alias("in_dw"))
    )
    ends = {
        f"{table}_{name}_amount": end(F.when(F.col(f"in_{table}"), F.col("amount")))
        for table in ("stg", "dw")
        for name, end in (("min", F.min), ("max", F.max))
    }
    return (
        amounts.groupBy("order_id")
        .agg(
            F.bool_or("in_stg").alias("in_stg"),
            F.bool_or("in_dw").alias("in_dw"),
            F.bool_or(F.col("in_stg") & F.col("in_dw") & F.col("amount").isNotNull()).alias("agrees"),
            *[c.alias(name) for name, c in ends.items()],
        )
        .filter(F.col("in_stg") & F.col("in_dw") & ~F.col("agrees"))
        .select("order_id", *ends)
    )


def completeness_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, missing values and r2 percentage missing, in one scan.

    Missing means NULL; for text also blank after trimming; for floating
    columns also NaN.
    """
    exprs = []
    names = []
    for field in df.schema.fields:
        c = F.col(field.name)
        missing = c.isNull()
        if isinstance(field.dataType, StringType):
            missing = missing | (trim_ws(c) == "")
        elif field.dataType.typeName() in ("double", "float"):
            missing = missing | F.isnan(c)
        exprs.append(F.count_if(missing).alias(field.name))
        names.append(field.name)
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *exprs)
    long = wide.unpivot(["_rows"], names, "column_name", "missing")
    return long.select(
        "column_name",
        F.col("_rows").alias("rows"),
        "missing",
        r2(F.try_divide(F.lit(100.0) * F.col("missing"), F.col("_rows"))).alias("missing_pct"),
    )


def stg_orders_duplicates(stg: DataFrame) -> DataFrame:
    """Order ids on more than one staged row: rows, distinct versions, first and last load.

    Identical rows are collapsed first (NULLs and NaNs equal), with partial
    aggregation before each shuffle.
    """
    versions = stg.groupBy(*stg.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy("order_id")
        .agg(
            F.sum("_n").alias("rows"),
            F.count(F.lit(1)).alias("versions"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .filter(F.col("rows") > 1)
    )


def stg_orders_late_loads(stg: DataFrame) -> DataFrame:
    """Per UTC order day: rows, rows loaded more than 48 hours late, and the longest delay in hours."""
    from ragline.functions import utc_date

    delay_us = F.unix_micros("loaded_at") - F.unix_micros("order_ts")
    return (
        stg.filter(F.col("order_ts").isNotNull())
        .groupBy(utc_date("order_ts").alias("order_date"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(delay_us > F.lit(48 * _MICROS_PER_HOUR)).alias("late_rows"),
            F.max(delay_us / F.lit(float(_MICROS_PER_HOUR))).alias("max_delay_hours"),
        )
    )


# Columns in which the warehouse copy of an order should equal the staged one.
COPIED_COLUMNS = ("customer_id", "order_status", "total_amount", "order_date")


def order_copy_diff(stg: DataFrame, dw: DataFrame) -> DataFrame:
    """Orders that differ between staging and warehouse, and the columns in which they do.

    Each side of an order is its last loaded rows; a column differs when its sets of values do, NULL and NaN being
    values. Both tables go through one grouping by order and load time, where repeated rows melt together, and one by order
    that keeps each side's last load. So no rows are paired, and an order with very many versions is spread over many tasks first.
    """

    def side(rows: DataFrame, staged: bool, loaded: str, order_date) -> DataFrame:
        return rows.select(
            "order_id", F.lit(staged).alias("staged"), F.col(loaded).cast("timestamp").alias("loaded"),
            "customer_id", "order_status", "total_amount", order_date.alias("order_date"))

    both = side(stg, True, "loaded_at", utc_date("order_ts")).unionByName(side(dw, False, "load_date", F.col("order_date")))
    # In a struct, a NULL is kept as a value of the set.
    versions = both.groupBy("order_id", "staged", "loaded").agg(
        *[F.sort_array(F.collect_set(F.struct(c))).alias(c) for c in COPIED_COLUMNS])
    last = lambda staged: F.max_by(F.struct(*COPIED_COLUMNS), F.when(F.col("staged") == staged, F.col("loaded")))
    pairs = versions.groupBy("order_id").agg(last(True).alias("stg"), last(False).alias("dw"))
    names = sorted(COPIED_COLUMNS)
    changed = F.array_compact(F.array(*[F.when(F.col(f"stg.{c}") != F.col(f"dw.{c}"), F.lit(c)) for c in names]))
    difference = (
        F.when(F.col("dw").isNull(), "staged_only").when(F.col("stg").isNull(), "warehouse_only").when(F.size(changed) > 0, "changed"))
    return pairs.select("order_id", difference.alias("difference"), changed.alias("changed_columns")).where("difference IS NOT NULL")
