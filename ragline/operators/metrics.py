"""Rule metrics: the first cell of each rule's SQL, as a double.

Each distinct query runs once per run, as a Spark query of its own, and many
run at the same time. Texts that differ only in case, white space or the like are one query. Only one number per text reaches the driver. So a text that fails or
takes too long is stopped alone, never changes another rule's value, and every text has
its own start and end.

Rule SQL runs in the session it is given, which decides what tables it can read
(``TableFolder.rule_session``). It may ask for the current date or time. A run for a given
day measures as of that day, so those calls are replaced by the day before the text runs.
"""

from __future__ import annotations

import hashlib
import re
import threading
import time
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from dataclasses import dataclass, replace
from datetime import date, datetime, timezone

from pyspark import SparkContext
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from py4j.protocol import Py4JJavaError

from ragline.schemas import METRIC

QUERY_FAILED = "QUERY_FAILED"
EMPTY_RESULT = "EMPTY_RESULT"
TIMEOUT = "TIMEOUT"

# Driver threads used to parse and analyse rule SQL.
PLANNING_THREADS = 8

# Rule queries that run at the same time.
RUNNING_QUERIES = 16

# How often a query with a time limit is looked at.
WATCH_SECONDS = 0.2

# What a metric tells about its query: first and last moment, running time, and the words of its error.
RUN_COLUMNS = ("started", "ended", "seconds", "error_text")

# Functions that read the clock; those of the second group only do so when called.
CLOCK = r"(?i)\b(current_date|current_timestamp|localtimestamp|curdate|now)\b"
_QUOTED = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|--[^\n]*|/\*.*?\*/|\bas\s+\w+"""
_CLOCK_CALL = re.compile(
    rf"(?is){_QUOTED}|(?<![\w.])(?P<name>(?:current_date|current_timestamp|localtimestamp)\b(?:\s*\(\s*\))?|(?:curdate|now)\s*\(\s*\))"
)


def as_of_day(text: str, day: date) -> str:
    """``text`` with ``day`` in place of the current date, and its last moment (UTC) in place of the current time."""

    def fixed(found: re.Match) -> str:
        name = (found["name"] or "").lower()
        if not name:
            return found[0]
        if "date" in name:
            return f"DATE'{day}'"
        kind = "TIMESTAMP_NTZ" if name.startswith("local") else "TIMESTAMP"
        return f"{kind}'{day} 23:59:59.999999{'' if name.startswith('local') else 'Z'}'"

    return _CLOCK_CALL.sub(fixed, text)


def clean_sql(text: str | None) -> str | None:
    """Drop surrounding white space and one trailing ';'."""
    if text is None:
        return None
    cleaned = text.strip()
    if cleaned.endswith(";"):
        cleaned = cleaned[:-1].rstrip()
    return cleaned


def sql_key(text: str | None) -> str | None:
    """A short stable key naming one cleaned SQL text."""
    cleaned = clean_sql(text)
    if cleaned is None:
        return None
    return hashlib.sha256(cleaned.encode("utf-8")).hexdigest()[:24]


@dataclass
class MetricValue:
    key: str
    value: float | None
    error_code: str | None
    started: datetime | None = None
    ended: datetime | None = None
    seconds: float | None = None
    error_text: str | None = None


def _as_query(spark: SparkSession, text: str) -> DataFrame:
    """The first column of the first row of ``text``, read strictly as a query.

    The text is wrapped as a subquery, so commands and multi-statement text do
    not parse and nothing but a query can run.
    """
    df = spark.sql(f"SELECT * FROM (\n{text}\n) AS rule_query LIMIT 1")
    # By position: names may repeat, or hold a dot that would read as a field access.
    df = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
    first = F.col("c0").try_cast("double")
    return df.select(F.when(~F.isnan(first), first).alias("value"))


def error_text(error: Exception) -> str:
    """The first line of a query's error, which names what it didn't find or couldn't compute."""
    text = error.java_exception.getMessage() if isinstance(error, Py4JJavaError) else str(error)
    return (text or type(error).__name__).strip().splitlines()[0]


def is_query_error(spark: SparkSession, error: Exception) -> bool:
    """False for a cancelled job or a stopped session: those say nothing about a rule."""
    java = spark.sparkContext._jsc
    return java is not None and not java.sc().isStopped() and "cancelled" not in str(error).lower()


class _Watch:
    """Stops a query once its tasks have run for ``limit`` seconds; time spent waiting for other queries doesn't count."""

    def __init__(self, context: SparkContext, limit: float):
        self.context, self.limit, self.group = context, limit, f"ragline-{uuid.uuid4().hex}"
        self.done, self.waited, self.late = threading.Event(), 0.0, False
        self.thread = threading.Thread(target=self._look, daemon=True)

    def __enter__(self) -> _Watch:
        self.context.setJobGroup(self.group, "rule query", interruptOnCancel=True)
        self.thread.start()
        return self

    def __exit__(self, *_) -> None:
        self.done.set()
        self.thread.join()

    def _running(self) -> bool:
        status = self.context.statusTracker()
        jobs = [status.getJobInfo(job) for job in status.getJobIdsForGroup(self.group)]
        stages = [status.getStageInfo(stage) for job in jobs if job and job.status == "RUNNING" for stage in job.stageIds]
        return any(stage and stage.numActiveTasks > 0 for stage in stages)

    def _look(self) -> None:
        began = seen = time.monotonic()
        while not self.done.wait(WATCH_SECONDS):
            now = time.monotonic()
            self.waited += 0 if self._running() else now - seen
            seen = now
            if now - began - self.waited > self.limit:
                self.late = True
                # A query can start another job after one is cancelled, so go on until it has ended.
                self.context.cancelJobGroup(self.group)


class Alike:
    """Groups keys whose queries have the same analysed plan; keeps one query of each group."""

    def __init__(self):
        self.groups: dict[int, list[tuple[DataFrame, list[str]]]] = {}

    def add(self, key: str, query: DataFrame) -> None:
        found = self.groups.setdefault(query.semanticHash(), [])
        for other, keys in found:
            if other.sameSemantics(query):
                return keys.append(key)
        found.append((query, [key]))

    def __iter__(self) -> Iterator[tuple[DataFrame, list[str]]]:
        return (group for found in self.groups.values() for group in found)


def _planned(spark: SparkSession, key: str, text: str) -> DataFrame | MetricValue:
    """The query of one text. A text that can't be analysed never runs, so it has no times."""
    try:
        return _as_query(spark, text)
    except (PySparkException, Py4JJavaError) as error:
        if not is_query_error(spark, error):
            raise
        return MetricValue(key, None, QUERY_FAILED, error_text=error_text(error))


def _measure(spark: SparkSession, key: str, query: DataFrame, time_limit: float | None) -> MetricValue:
    """Run one query."""
    watch = _Watch(spark.sparkContext, time_limit) if time_limit is not None else None
    began = datetime.now(timezone.utc)
    value, code, words = None, None, None
    try:
        with watch or nullcontext():
            rows = query.collect()
        value, code = (rows[0]["value"], None) if rows else (None, EMPTY_RESULT)
    except (PySparkException, Py4JJavaError) as error:
        if watch and watch.late:
            code, words = TIMEOUT, f"stopped after {time_limit:g} seconds"
        elif is_query_error(spark, error):
            code, words = QUERY_FAILED, error_text(error)
        else:
            raise
    ended = datetime.now(timezone.utc)
    seconds = (ended - began).total_seconds() - (watch.waited if watch else 0)
    return MetricValue(key, value, code, began, ended, max(seconds, 0.0), words)


def run_sql_metrics(spark: SparkSession, texts: Iterable[str | None], time_limit: float | None = None) -> list[MetricValue]:
    """Measure every distinct text; return its value or error code with start, end and running time of its query.

    Texts with the same plan share one run. A query that runs for more than ``time_limit`` seconds is stopped and gets
    ``TIMEOUT``; with a limit, every text has a run and a time of its own.
    """
    distinct: dict[str, str] = {}
    for text in texts:
        cleaned = clean_sql(text)
        if cleaned is not None:
            distinct.setdefault(sql_key(cleaned), cleaned)
    wanted = sorted(distinct.items())
    if time_limit is not None:
        def alone(key: str, text: str) -> MetricValue:
            query = _planned(spark, key, text)
            return query if isinstance(query, MetricValue) else _measure(spark, key, query, time_limit)

        with ThreadPoolExecutor(max_workers=RUNNING_QUERIES) as pool:
            return list(pool.map(lambda item: alone(*item), wanted))
    alike, out = Alike(), []
    with ThreadPoolExecutor(max_workers=PLANNING_THREADS) as pool:
        for (key, _), query in zip(wanted, pool.map(lambda item: _planned(spark, *item), wanted)):
            if isinstance(query, MetricValue):
                out.append(query)
            else:
                alike.add(key, query)
    with ThreadPoolExecutor(max_workers=RUNNING_QUERIES) as pool:
        for (_, keys), found in zip(alike, pool.map(lambda group: _measure(spark, group[1][0], group[0], None), alike)):
            out += [replace(found, key=key) for key in keys]
    return out


def missing_tables(spark: SparkSession, text: str | None) -> list[str]:
    """Tables that a query reads but the session doesn't know, as written; none if it isn't one readable query."""
    try:
        plan = spark.sql(f"EXPLAIN EXTENDED SELECT * FROM (\n{clean_sql(text) or ''}\n) AS rule_query").first()[0]
    except PySparkException:
        return []
    # In the analysed plan, names that a WITH clause defines are already replaced.
    analysed = plan.partition("== Analyzed Logical Plan ==")[2]
    names = {tuple(found.split(", ")) for found in re.findall(r"'UnresolvedRelation \[(.+?)\]", analysed)}
    return sorted(".".join(n) for n in names if not spark.catalog.tableExists(".".join(f"`{part}`" for part in n)))


METRIC_VALUES_SCHEMA = (
    "sql_text string, as_of date, value double, metric_error string, started timestamp, ended timestamp,"
    " seconds double, error_text string"
)


def rule_metric_requests(rules: DataFrame, roles: str = "all") -> DataFrame:
    """(rule_id, role, sql_text) for the metrics the rules need.

    ``roles='all'`` asks for every numerator and every present denominator;
    ``roles='needed'`` asks only for what each rule's check reads (no
    denominator for count and variance rules).
    """
    from ragline.operators.catalog import check_kind

    num = rules.select(
        "rule_id", F.lit("numerator").alias("role"), F.col("numerator_sql").alias("sql_text")
    )
    den_rules = rules.filter(F.col("denominator_sql").isNotNull())
    if roles == "needed":
        den_rules = den_rules.filter(check_kind().isin("standard_percent", "p2p_percent"))
    den = den_rules.select(
        "rule_id", F.lit("denominator").alias("role"), F.col("denominator_sql").alias("sql_text")
    )
    return num.unionByName(den)


def _fails_analysis(spark: SparkSession, text: str) -> str | None:
    try:
        _as_query(spark, clean_sql(text))
    except (PySparkException, Py4JJavaError) as error:
        if not is_query_error(spark, error):
            raise
        return error_text(error)
    return None


def evaluate_metrics(spark: SparkSession, requests: DataFrame, time_limit: float | None = None) -> DataFrame:
    """Run the requested SQL; returns the requests with value, error_code and ``RUN_COLUMNS`` in place of the text.

    ``requests`` have rule_id, role and sql_text, perhaps more keys, and perhaps ``as_of``, the day to measure each as
    of; without it, the clock is the real one. Only the distinct SQL texts, and the days of
    those that use the clock, travel to the driver, and one value for each comes back.
    """
    keys = [c for c in requests.columns if c not in ("sql_text", "as_of")]
    day = F.when(F.col("sql_text").rlike(CLOCK), F.col("as_of")) if "as_of" in requests.columns else F.lit(None).cast("date")
    requests = requests.withColumn("as_of", day)
    wanted = [tuple(r) for r in requests.select("sql_text", "as_of").where("sql_text IS NOT NULL").distinct().collect()]
    # A text that can't be analysed fails on every day, so one look is enough.
    dated = sorted({text for text, as_of in wanted if as_of is not None})
    with ThreadPoolExecutor(max_workers=PLANNING_THREADS) as pool:
        broken = {text: why for text, why in zip(dated, pool.map(lambda t: _fails_analysis(spark, t), dated)) if why}
    bound = {
        (text, as_of): text if as_of is None else as_of_day(text, as_of)
        for text, as_of in wanted if as_of is None or text not in broken
    }
    by_key = {m.key: m for m in run_sql_metrics(spark, bound.values(), time_limit)}
    rows = []
    for text, as_of in wanted:
        if (text, as_of) in bound:
            m = by_key[sql_key(bound[text, as_of])]
            rows.append((text, as_of, m.value, m.error_code, m.started, m.ended, m.seconds, m.error_text))
        else:
            rows.append((text, as_of, None, QUERY_FAILED, None, None, None, broken[text]))
    values = requests.sparkSession.createDataFrame(rows, METRIC_VALUES_SCHEMA)
    same = (F.col("r.sql_text") == F.col("v.sql_text")) & F.col("r.as_of").eqNullSafe(F.col("v.as_of"))
    return requests.alias("r").join(values.alias("v"), same, "left").select(
        *[F.col(f"r.{c}") for c in keys],
        "value",
        F.coalesce("metric_error", F.when(F.col("r.sql_text").isNull(), F.lit(QUERY_FAILED))).alias("error_code"),
        *RUN_COLUMNS,
    )


def scalar_sql_metric(spark: SparkSession, rules: DataFrame) -> DataFrame:
    """Numerator and (when present) denominator metric of each valid active rule."""
    return evaluate_metrics(spark, rule_metric_requests(rules, "all")).select(
        *[f.name for f in METRIC.fields]
    )
