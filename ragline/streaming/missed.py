"""Loads that didn't come: one alert per silence of a table, while it lasts.

Each table is expected to load every day from Monday to Saturday once it has loaded for the first time. Time passes
with the load events of all tables, so a table's silence shows without an event of its own. Arriving events are reduced
to the days on which a table loaded, and gaps are worked out from these few rows. A late load
therefore shortens, splits or ends its gap, whenever it comes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ragline.functions import trim_ws
from ragline.schemas import REFRESH_METADATA
from ragline.sources.tables import path_exists, read_stream
from ragline.streaming.refresh import qualifying_events

TABLE = ("data_schema", "data_table")
_LOAD_DAYS = "data_schema string, data_table string, load_day date, batch_id bigint"
_ALERTS = "data_schema string, data_table string, silent_from date, batch_id bigint"

SUNDAY = 1


def load_gaps(load_days: DataFrame) -> DataFrame:
    """Silences of each table: first expected day without a load, number of such days, and the load that ended it.

    ``load_days`` has data_schema, data_table and load_day. The newest load day of any table is the present; a table
    that hasn't loaded since has no ``resumed_on``. NULL names are names of their own.
    """
    days = load_days.select(*TABLE, "load_day").distinct()
    newest = days.agg(F.max("load_day").alias("present"))
    resumed = F.lead("load_day").over(Window.partitionBy(*TABLE).orderBy("load_day"))
    gaps = days.withColumn("resumed_on", resumed).crossJoin(F.broadcast(newest)).withColumn("until", F.coalesce("resumed_on", "present"))
    between = F.sequence(F.date_add("load_day", 1), F.date_sub("until", 1))
    expected = F.filter(between, lambda day: F.dayofweek(day) != SUNDAY)
    return (
        gaps.where(F.datediff("until", "load_day") > 1)
        .withColumn("expected", expected).where(F.size("expected") > 0)
        .select(*TABLE, F.col("expected")[0].alias("silent_from"), F.size("expected").cast("bigint").alias("missed_days"), "resumed_on")
    )


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Store a micro-batch's rows; a replay replaces them."""
    (
        rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)
    )


def sent_alerts(spark: SparkSession, out_path: str) -> DataFrame:
    """Every alert so far, with the micro-batch that sent it: (data_schema, data_table, silent_from, batch_id)."""
    return _read(spark, f"{out_path}/alerts", _ALERTS)


def missed_refreshes(
    spark: SparkSession, events_path: str, out_path: str, checkpoint: str, trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Follow load events, and alert once for each table that falls silent; returns all gaps known now.

    Alerts are appended under ``out_path``: one when a table is first seen to be silent from a day on, whatever else
    arrives while it stays silent. A restart goes on behind the last finished micro-batch, and a repeated one writes
    the same alerts in place of its own.
    """
    events = qualifying_events(read_stream(spark, events_path, REFRESH_METADATA, max_files_per_trigger))
    named = events.select(
        F.lower(trim_ws("dataset_id")).alias("data_schema"), F.lower(trim_ws("table_name")).alias("data_table"), F.col("refresh_date").alias("load_day"))

    def alert(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.distinct(), f"{out_path}/load_days", batch_id)
        known = _read(spark, f"{out_path}/load_days", _LOAD_DAYS).where(F.col("batch_id") <= batch_id)
        silent = load_gaps(known).where("resumed_on IS NULL").select(*TABLE, "silent_from")
        earlier = sent_alerts(spark, out_path).where(F.col("batch_id") < batch_id)
        same = [F.col(f"now.{c}").eqNullSafe(F.col(f"sent.{c}")) for c in (*TABLE, "silent_from")]
        new = silent.alias("now").join(earlier.alias("sent"), same, "left_anti")
        # Read in full before the folder it came from is written to.
        _write_batch(spark.createDataFrame(new.collect(), silent.schema), f"{out_path}/alerts", batch_id)

    query = (
        named.writeStream.foreachBatch(alert).option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True})).start()
    )
    query.awaitTermination()
    return load_gaps(_read(spark, f"{out_path}/load_days", _LOAD_DAYS))
