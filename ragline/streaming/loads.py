"""Staged rows as a stream, checked load day by load day.

One bad load hardly moves a metric of the whole table, but it shows in the
metrics of its own day. Arriving rows are kept by load day; the rules, given as
aggregate expressions, are then measured for all days in one read.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragline.functions import utc_date
from ragline.operators.catalog import is_count_type
from ragline.operators.checks import OUTCOME_COLUMNS, grade_rules
from ragline.operators.expressions import (
    as_double, check_aggregate, checked_expression_rules, measure_stored, measured_apart, same_expressions, suspects,
)
from ragline.operators.metrics import QUERY_FAILED, is_query_error
from ragline.sources.tables import path_exists, read_stream

# Partition columns of the kept rows, named so that no rule takes them for columns of its table.
DAY, BATCH = "_load_day", "_batch_id"

# Days measured at the same time when a rule fails on some of them.
RUNNING_DAYS = 8


def keep_by_load_day(
    spark: SparkSession, rows_path: str, schema, loaded_at: str, out_path: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Store all rows that arrived since the last call under their UTC load day; return every row kept.

    A row goes to its own day however late it comes. A replayed batch replaces the rows it wrote before.
    """

    follow(read_stream(spark, rows_path, schema, max_files_per_trigger), checkpoint,
           lambda batch, batch_id: write_batch(batch.withColumn(DAY, utc_date(loaded_at)), batch_id, out_path, DAY))
    return read_kept(spark, out_path, schema)


def follow(arriving: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None]) -> None:
    """Hand every micro-batch that has arrived since the last call to ``handle``."""
    query = (
        arriving.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def write_batch(rows: DataFrame, batch_id: int, path: str, *partitions: str) -> None:
    """Store what a micro-batch gave; a replay replaces it."""
    (
        rows.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions, BATCH)
        .parquet(path)
    )


def read_kept(spark: SparkSession, path: str, schema) -> DataFrame:
    """Rows stored with their load day and micro-batch; none if nothing has arrived yet."""
    kept = spark.createDataFrame([], schema).withColumns({DAY: F.lit(None).cast("date"), BATCH: F.lit(None).cast("bigint")})
    return spark.read.schema(kept.schema).parquet(path) if path_exists(spark, path) else kept


def measure_days(kept: DataFrame, texts: list[str], days: list) -> list[tuple]:
    """(expression, day, value, error text) of each aggregate expression on each day.

    All are measured in one read, except those that count distinct values: each of these has a read of its own.
    """
    same = same_expressions(kept, texts)
    found = _measure_days(kept, [t for t in same if not measured_apart(t)], days)
    for text in filter(measured_apart, same):
        found += _measure_days(kept, [text], days)
    return [(text, *outcome) for first, *outcome in found for text in same[first]]


def _measure_days(kept: DataFrame, texts: list[str], days: list) -> list[tuple]:
    """As ``measure_days``, in one aggregation where none fails. One that does is measured day by day."""
    if not texts:
        return []
    try:
        found = kept.groupBy(DAY).agg(*[as_double(t).alias(f"m{i}") for i, t in enumerate(texts)]).collect()
        return [(t, row[0], None if v is None or v != v else v, None) for row in found for t, v in zip(texts, row[1:])]
    except (PySparkException, Py4JJavaError) as error:
        if not is_query_error(kept.sparkSession, error):
            raise
        named = suspects(texts, error)
    if len(texts) > 1:
        return _measure_days(kept, [t for t in texts if t not in named], days) + _measure_days(kept, named, days)
    with ThreadPoolExecutor(max_workers=RUNNING_DAYS) as pool:
        alone = pool.map(lambda day: measure_stored(kept.filter(F.col(DAY) == F.lit(day)), texts)[texts[0]], days)
        return [(texts[0], day, *outcome) for day, outcome in zip(days, alone)]


def rules_and_requests(catalog: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Valid active expression rules of ``table``, and what to measure for them: (rule_id, role, expression)."""
    rules = checked_expression_rules(catalog).filter((F.col("data_table") == table) & F.col("error_code").isNull())
    rules = rules.drop("error_code")
    return rules, rules.select("rule_id", F.lit("numerator").alias("role"), F.col("numerator_expr").alias("expression")).unionByName(
        rules.filter(~is_count_type()).select(
            "rule_id", F.lit("denominator").alias("role"), F.col("denominator_expr").alias("expression")))


def grade_days(rules: DataFrame, requests: DataFrame, measured: list[tuple], counts: DataFrame) -> DataFrame:
    """Outcome of each rule on each day from (expression, day, value, error text) rows.

    ``counts`` has the load_date and number of rows of each day.
    """
    values = rules.sparkSession.createDataFrame(measured, "expression string, load_date date, value double, error_text string")
    metrics = requests.alias("r").join(values.alias("v"), F.col("r.expression").eqNullSafe(F.col("v.expression"))).select(
        "rule_id", "load_date", "role", "value",
        F.when(F.col("error_text").isNotNull(), F.lit(QUERY_FAILED)).alias("error_code"),
        F.lit(None).cast("timestamp").alias("started"), F.lit(None).cast("timestamp").alias("ended"),
        F.lit(None).cast("double").alias("seconds"), "error_text")
    due = metrics.filter("role = 'numerator'").select("rule_id", "load_date")
    graded = grade_rules(rules.join(due, "rule_id"), metrics, keys=("rule_id", "load_date"))
    return graded.join(counts, "load_date").select("rule_id", *counts.columns, *OUTCOME_COLUMNS[1:])


def load_day_checks(kept: DataFrame, catalog: DataFrame, table: str) -> DataFrame:
    """Outcome of every valid active expression rule of ``table`` on every load day of its kept rows."""
    spark = kept.sparkSession
    rules, requests = rules_and_requests(catalog, table)
    staged = kept.groupBy(F.col(DAY).alias("load_date")).agg(F.count(F.lit(1)).alias("staged_rows")).collect()
    days = [r["load_date"] for r in staged]
    bare = kept.drop(DAY, BATCH)
    texts = [r[0] for r in requests.select("expression").distinct().collect()]
    problems = {t: "no expression" if t is None else check_aggregate(bare, t) for t in texts}
    rows = measure_days(kept, sorted(t for t, problem in problems.items() if problem is None), days)
    rows += [(t, day, None, problem) for t, problem in problems.items() if problem is not None for day in days]
    return grade_days(rules, requests, rows, spark.createDataFrame(staged, "load_date date, staged_rows bigint"))
