"""Shifts of a column's values from one load day to the next, which an average may not show.

Each load day is summed up once: text columns by the number of rows of each value, number columns by
evenly spaced quantiles. Days are then compared by these summaries alone, so a new day never
makes earlier rows be read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ragline.functions import utc_date

# Quantiles that sum up a day's numbers. Each share is then known to within half of one part in so many.
QUANTILES = 1000
ACCURACY = 10_000

DAYS_BEFORE = 7


def text_summary(rows: DataFrame, columns: Sequence[str], loaded_at: str) -> DataFrame:
    """(data_column, load_date, value, rows): how often each value occurs on a load day; NULL is a value."""
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("data_column"), F.col(c).alias("value")) for c in columns])).alias("of")
    return rows.select(utc_date(loaded_at).alias("load_date"), each).groupBy("of.data_column", "load_date", "of.value").agg(
        F.count(F.lit(1)).alias("rows"))


def number_summary(rows: DataFrame, columns: Sequence[str], loaded_at: str) -> DataFrame:
    """(data_column, load_date, rows, quantiles) of the values that are neither NULL nor NaN."""
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("data_column"), F.col(c).cast("double").alias("value")) for c in columns])).alias("of")
    usable = rows.select(utc_date(loaded_at).alias("load_date"), each).select("load_date", "of.*")
    places = F.array(*[F.lit((i + 0.5) / QUANTILES) for i in range(QUANTILES)])
    value = F.when(~F.isnan("value"), F.col("value"))
    return usable.groupBy("data_column", "load_date").agg(
        F.count(value).alias("rows"), F.percentile_approx(value, places, ACCURACY).alias("quantiles"))


def _compared(days: DataFrame, days_before: int) -> DataFrame:
    """(load_date, source, weight): each load date with itself (weight 1) and the dates it is compared with (weight -1)."""
    earlier = F.collect_list("load_date").over(Window.orderBy("load_date").rowsBetween(-days_before, -1))
    ranked = days.withColumn("earlier", earlier)
    return ranked.select("load_date", F.col("load_date").alias("source"), F.lit(1).alias("side")).unionAll(
        ranked.where(F.size("earlier") == days_before).select("load_date", F.explode("earlier"), F.lit(-1)))


def column_shift(texts: DataFrame, numbers: DataFrame, days_before: int = DAYS_BEFORE) -> DataFrame:
    """How far each column's values on each load day differ from those of the load days before it, from 0 to 1.

    Takes the two summaries. For text it is the share of rows that would need another value; for numbers the largest difference
    between the shares of values up to any number, to within 0.01. ``shift`` is NULL with
    fewer than ``days_before`` earlier load days, or without values on one side.
    """
    days = texts.select("load_date").unionAll(numbers.select("load_date")).distinct()
    pairs = _compared(days, days_before)
    key = ["data_column", "load_date"]

    def with_totals(found: DataFrame, totals: DataFrame) -> DataFrame:
        """Each side's rows as shares of all rows of that side."""
        return found.join(totals, key).withColumn(
            "share", F.when(F.col("side") == 1, F.col("rows") / F.col("day_values")).otherwise(-F.col("rows") / F.col("earlier_values")))

    def totals_of(summary: DataFrame) -> DataFrame:
        sums = summary.groupBy("data_column", F.col("load_date").alias("source")).agg(F.sum("rows").alias("rows"))
        side = lambda s: F.coalesce(F.sum(F.when(F.col("side") == s, F.col("rows"))), F.lit(0))
        return sums.join(pairs, "source").groupBy(*key).agg(side(1).alias("day_values"), side(-1).alias("earlier_values"))

    def of_pairs(summary: DataFrame) -> DataFrame:
        return summary.withColumnRenamed("load_date", "source").join(pairs, "source")

    both = (F.col("day_values") > 0) & (F.col("earlier_values") > 0)
    text_totals, number_totals = totals_of(texts), totals_of(numbers)
    by_value = with_totals(of_pairs(texts), text_totals).groupBy(*key, "value").agg(F.sum("share").alias("share"))
    text_shift = by_value.groupBy(*key).agg((F.sum(F.abs("share")) / 2).alias("shift"))

    # Quantiles of the day and of those before it, in order: a running sum of shares is the difference up to each.
    points = with_totals(of_pairs(numbers), number_totals).where(both).select(*key, (F.col("share") / QUANTILES).alias("share"), F.explode("quantiles").alias("value"))
    up_to = F.sum("share").over(Window.partitionBy(*key).orderBy("value").rangeBetween(Window.unboundedPreceding, 0))
    number_shift = points.withColumn("up_to", up_to).groupBy(*key).agg(F.max(F.abs("up_to")).alias("shift"))

    shifts = text_totals.join(text_shift, key, "left").unionByName(number_totals.join(number_shift, key, "left"))
    return shifts.select(*key, F.col("day_values").cast("bigint").alias("day_values"), F.when(both, F.greatest(F.lit(0.0), F.least(F.lit(1.0), "shift"))).alias("shift"))
