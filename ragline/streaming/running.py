"""Grades of a whole growing table, kept current without reading its earlier rows again.

An aggregate expression such as ``count(*) - count(email)`` is made of aggregates that can be
merged. Each is measured once for every load day among newly arrived rows, and only these parts are
stored. Merging the parts of all days up to one gives the table's value as of that day:

* counts and sums add up, an average is a sum and a count, and the least and greatest values are those of all parts;
* for a count of distinct values the values themselves are stored, once for each micro-batch and day that had
  them; a value counts from the first day that had it.

Spark itself tells where an aggregate ends and whether the rest can be worked out from merged parts. Expressions with
any other aggregate, such as a median, can't be merged. Only for these are the rows kept and read in full.
"""

from __future__ import annotations

import hashlib
import re
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ragline.functions import utc_date
from ragline.operators.expressions import check_aggregate, measure_stored
from ragline.operators.metrics import is_query_error
from ragline.session import cut_lineage
from ragline.sources.tables import path_exists, read_stream
from ragline.streaming.loads import (
    BATCH, DAY, RUNNING_DAYS, follow, grade_days, measure_days, read_kept, rules_and_requests, write_batch,
)

_CALL = re.compile(r"(?i)\b(count_if|count|sum|avg|min|max)\s*\(")
_DISTINCT = re.compile(r"(?i)\s*distinct\b")
#: How parts of several days make one.
_MERGED = {"count_if": F.sum, "count": F.sum, "sum": F.sum, "min": F.min, "max": F.max}


class Part(NamedTuple):
    """An aggregate to store: its function, what stands in its brackets, and whether distinct values are counted."""

    function: str
    inner: str
    distinct: bool = False

    @property
    def text(self) -> str:
        # Distinct values are stored apart. Counting all of them tells whether they can be read at all.
        return f"{self.function}({self.inner})"

    @property
    def name(self) -> str:
        return "part_" + hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:16]


def _readable(text: str, empty: DataFrame) -> bool:
    try:
        empty.agg(F.expr(text))
    except PySparkException:
        return False
    return True


def mergeable(text: str, empty: DataFrame) -> tuple[str, list[Part]] | None:
    """``text`` in terms of its parts' names, and the parts; None if it holds what can't be merged.

    ``empty`` has the columns of the table.
    """
    out, parts, at = [], [], 0
    while call := _CALL.search(text, at):
        # The aggregate ends at the first bracket that leaves a whole expression.
        ends = (m.start() for m in re.finditer(r"\)", text[call.end():]))
        end = next((call.end() + e for e in ends if _readable(text[call.start() : call.end() + e + 1], empty)), None)
        if end is None:
            return None
        function, inner = call[1].lower(), text[call.end() : end]
        distinct = _DISTINCT.match(inner)
        if distinct and function != "count":
            return None
        if function == "avg":
            own = [Part("sum", f"cast(({inner}) as double)"), Part("count", inner)]
            shown = f"({own[0].name} / nullif({own[1].name}, 0))"
        else:
            own = [Part(function, inner[distinct.end():] if distinct else inner, bool(distinct))]
            shown = own[0].name
        out += [text[at : call.start()], shown]
        parts += own
        at = end + 1
    out.append(text[at:])
    if not parts or re.search("['\"`]", "".join(out)):
        return None  # what looks like an aggregate may be part of a quoted text
    merged = "".join(out)
    try:
        stored = empty.agg(*[F.expr(p.text).alias(p.name) for p in dict.fromkeys(parts)])
        # Fails if an aggregate or a column of the table is left.
        stored.agg(F.max(F.expr(merged)))
    except PySparkException:
        return None
    return (merged, parts) if all(isinstance(f.dataType, T.NumericType) for f in stored.schema) else None


def measure_parts(rows: DataFrame, parts: list[Part]) -> dict:
    """Per load day, the value of each part by name; parts that fail on a day are missing there."""
    try:
        found = rows.groupBy(DAY).agg(*[F.expr(p.text).alias(p.name) for p in parts]).collect()
        return {r[DAY]: dict(zip([p.name for p in parts], r[1:])) for r in found}
    except (PySparkException, Py4JJavaError) as error:
        if not is_query_error(rows.sparkSession, error):
            raise
    if len(parts) > 1:
        half = len(parts) // 2
        first, second = measure_parts(rows, parts[:half]), measure_parts(rows, parts[half:])
        return {day: first.get(day, {}) | second.get(day, {}) for day in first.keys() | second.keys()}
    days = [r[0] for r in rows.select(DAY).distinct().collect()]
    if len(days) == 1:
        return {days[0]: {}}
    with ThreadPoolExecutor(max_workers=RUNNING_DAYS) as pool:
        alone = pool.map(lambda day: measure_parts(rows.filter(F.col(DAY) == F.lit(day)), parts), days)
        return {day: values for found in alone for day, values in found.items()}


def _merged_by_day(spark: SparkSession, state: DataFrame, parts: list[Part], values_path: str) -> DataFrame:
    """Each part's value over all rows up to each load day. There is one row per day, so one task can order them."""
    days = state.groupBy(DAY).agg(*[_MERGED[p.function](p.name).alias(p.name) for p in parts])
    for part in (p for p in parts if p.distinct):
        if not path_exists(spark, f"{values_path}/{part.name}"):
            continue  # no row has had a value, so there are none to tell apart
        first = spark.read.parquet(f"{values_path}/{part.name}").groupBy("value").agg(F.min(DAY).alias(DAY))
        new = first.groupBy(DAY).agg(F.count(F.lit(1)).alias(part.name))
        days = days.drop(part.name).join(new, DAY, "left").fillna(0, [part.name])
    so_far = Window.orderBy(DAY).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return cut_lineage(days.select(DAY, *[_MERGED[p.function](p.name).over(so_far).alias(p.name) for p in parts]))


def running_rule_grades(
    spark: SparkSession, rows_path: str, schema: T.StructType, loaded_at: str, catalog: DataFrame, table: str, state_path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the rows that arrived since the last call, and grade the rules of ``table`` as of every load day.

    Returns rule_id, load_date, table_rows (rows loaded up to that day) and the outcome over these rows. A late row counts
    from its own load day on. Parts and progress are stored under ``state_path``: a restart goes on
    behind the last finished micro-batch, and a repeated one replaces its parts. Changed thresholds need
    no new read; a catalog with other expressions measures all rows once more, in a folder of its own.
    """
    rules, requests = rules_and_requests(catalog, table)
    texts = [r[0] for r in requests.select("expression").distinct().collect()]
    empty = spark.createDataFrame([], schema)
    problems = {t: "no expression" if t is None else check_aggregate(empty, t) for t in texts}
    working = sorted(t for t, problem in problems.items() if problem is None)
    split = {t: mergeable(t, empty) for t in working}
    whole = [t for t in working if split[t] is None]
    of_text = {t: found for t, found in split.items() if found is not None}
    all_rows = Part("count", "*")
    parts = sorted({all_rows, *(p for _, own in of_text.values() for p in own)})

    folder = f"{state_path}/{hashlib.sha256(repr((parts, bool(whole))).encode()).hexdigest()[:16]}"
    types = empty.agg(*[F.expr(p.text).alias(p.name) for p in parts]).schema
    stored = T.StructType([T.StructField(f.name, f.dataType) for f in types] + [T.StructField("failed", T.ArrayType(T.StringType()))])

    def keep_parts(batch: DataFrame, batch_id: int) -> None:
        dated = batch.withColumn(DAY, utc_date(loaded_at))
        found = measure_parts(dated, parts)
        for part in (p for p in parts if p.distinct):
            # Days without a value, or on which it can't be read, are left out.
            days = [day for day, values in found.items() if values.get(part.name)]
            if days:
                of_days = dated.filter(F.col(DAY).isin(days))
                values = of_days.groupBy(DAY, F.expr(f"struct({part.inner})").alias("value")).agg(F.expr(part.text).alias("n"))
                write_batch(values.where("n > 0").drop("n"), batch_id, f"{folder}/values/{part.name}")
        if whole:
            write_batch(dated, batch_id, f"{folder}/rows", DAY)
        names = [p.name for p in parts]
        rows = [(*map(values.get, names), [n for n in names if n not in values], day) for day, values in found.items()]
        day_schema = T.StructType([*stored, T.StructField(DAY, T.DateType())])
        write_batch(spark.createDataFrame(rows, day_schema), batch_id, f"{folder}/parts")

    follow(read_stream(spark, rows_path, schema, max_files_per_trigger), f"{folder}/checkpoint", keep_parts)

    state = read_kept(spark, f"{folder}/parts", stored)
    running = _merged_by_day(spark, state, parts, f"{folder}/values")
    counts = running.select(F.col(DAY).alias("load_date"), F.col(all_rows.name).alias("table_rows"))
    days = sorted(r[0] for r in counts.select("load_date").collect())
    failing = dict(state.select(DAY, F.explode("failed").alias("part")).groupBy("part").agg(F.min(DAY)).collect())

    # There is one row per day, so its greatest value is its value.
    found = measure_days(running, sorted({f"max({merged})" for merged, _ in of_text.values()}), days)
    value_of = {(merged, day): outcome for merged, day, *outcome in found}
    measured = []
    for text, (merged, own) in of_text.items():
        for day in days:
            broken = [p.text for p in own if p.name in failing and failing[p.name] <= day]
            measured.append((text, day, *((None, f"{broken[0]} fails on the rows") if broken else value_of[f"max({merged})", day])))
    if whole:
        kept = read_kept(spark, f"{folder}/rows", schema)
        up_to = lambda day: measure_stored(kept.filter(F.col(DAY) <= F.lit(day)).drop(DAY, BATCH), whole)
        with ThreadPoolExecutor(max_workers=RUNNING_DAYS) as pool:
            measured += [(text, day, *found) for day, values in zip(days, pool.map(up_to, days)) for text, found in values.items()]
    measured += [(t, day, None, problem) for t, problem in problems.items() if problem is not None for day in days]
    return grade_days(rules, requests, measured, counts)
