"""Checks: turn each rule's metrics into a graded outcome, or an error.

Metrics come first as a narrow table (rule_id, role, value, error_code); every
rule is then graded by one projection, choosing its check by behaviour and
threshold type:

==================  ==============================  =====================
check               rule_result                     denominator_result
==================  ==============================  =====================
standard_count      n                               NULL
standard_percent    r2(100 * (n / d))               d
variance (warm-up)  NULL, graded Green              NULL
variance            r2(100 * abs(n - b) / b)        b (baseline)
p2p_count           n                               NULL
p2p_percent         r2(100 * (d / n))               d
==================  ==============================  =====================

Errors are assigned before grading, in a fixed order, and an errored rule
keeps NULL results and grade.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragline.functions import grade, r2
from ragline.operators.catalog import check_kind, is_variance
from ragline.operators.metrics import evaluate_metrics, rule_metric_requests
from ragline.operators.variance import variance_baseline, variance_change, variance_warmup

NULL_NUMERATOR = "NULL_NUMERATOR"
NULL_DENOMINATOR = "NULL_DENOMINATOR"
ZERO_NUMERATOR = "ZERO_NUMERATOR"
ZERO_DENOMINATOR = "ZERO_DENOMINATOR"
BASELINE_NULL = "BASELINE_NULL"
BASELINE_ZERO = "BASELINE_ZERO"

OUTCOME_COLUMNS = (
    "rule_id",
    "numerator_result",
    "denominator_result",
    "rule_result",
    "result_rag",
    "error_code",
)

# Readable messages for status rows; the code is the stable part.
ERROR_MESSAGES = {
    "DUPLICATE_RULE_ID": "rule id appears on more than one catalog row",
    "THRESHOLD_INVALID": "amber or red threshold is missing or not an integer",
    "THRESHOLD_ORDER": "amber threshold is above red threshold",
    "PROCESS_DAYS_MISSING": "variance rule has no window length (process_days)",
    "DENOMINATOR_SQL_MISSING": "rule needs denominator SQL but has none",
    "THRESHOLD_TYPE_MISSING": "threshold type is missing",
    "QUERY_FAILED": "rule SQL failed to run or is not a query",
    "EMPTY_RESULT": "rule SQL returned no row",
    "TIMEOUT": "rule SQL ran longer than its time limit",
    NULL_NUMERATOR: "numerator is NULL",
    NULL_DENOMINATOR: "denominator is NULL",
    ZERO_NUMERATOR: "numerator is zero",
    ZERO_DENOMINATOR: "denominator is zero",
    BASELINE_NULL: "variance baseline is NULL",
    BASELINE_ZERO: "variance baseline is zero",
}


def error_message(code_col):
    """A readable message for an error code column."""
    expr = F.lit(None).cast("string")
    for code, message in ERROR_MESSAGES.items():
        expr = F.when(code_col == code, F.lit(f"{code}: {message}")).otherwise(expr)
    return F.when(code_col.isNotNull(), F.coalesce(expr, F.concat(code_col, F.lit(": rule failed"))))


def grade_rules(
    rules: DataFrame, metrics: DataFrame, baseline: DataFrame | None = None, keys: Sequence[str] = ("rule_id",)
) -> DataFrame:
    """Grade valid rules from their metrics (and, for Variance rules, their baseline).

    ``rules`` carry ``rule_id``, ``rule_behavior``, ``threshold_type``, ``amber``
    and ``red``; ``metrics`` is the narrow metric table; ``baseline`` has
    ``rule_id``, ``in_warmup`` and ``baseline`` for Variance rules. ``keys`` name
    one outcome, where a rule has several (such as one per day).
    Output: the outcome columns plus ``started``, ``ended`` and ``seconds`` of the rule's own queries.
    """
    num = metrics.filter(F.col("role") == "numerator").select(
        *keys,
        F.col("value").alias("n"),
        F.col("error_code").alias("n_err"),
        F.col("started").alias("n_started"),
        F.col("ended").alias("n_ended"),
        F.col("seconds").alias("n_seconds"),
        F.col("error_text").alias("n_text"),
    )
    den = metrics.filter(F.col("role") == "denominator").select(
        *keys,
        F.col("value").alias("d"),
        F.col("error_code").alias("d_err"),
        F.col("started").alias("d_started"),
        F.col("ended").alias("d_ended"),
        F.col("seconds").alias("d_seconds"),
        F.col("error_text").alias("d_text"),
    )
    joined = rules.withColumn("_check", check_kind()).join(num, list(keys), "left").join(den, list(keys), "left")
    if baseline is None:
        joined = joined.withColumns({"in_warmup": F.lit(None).cast("boolean"), "b": F.lit(None).cast("double")})
    else:
        joined = joined.join(
            baseline.select("rule_id", "in_warmup", F.col("baseline").alias("b")), "rule_id", "left"
        )

    n, d, b = F.col("n"), F.col("d"), F.col("b")
    chk = F.col("_check")
    uses_d = chk.isin("standard_percent", "p2p_percent")
    warm = F.coalesce(F.col("in_warmup"), F.lit(False))

    error = (
        F.when(F.col("n_err").isNotNull(), F.col("n_err"))
        .when(uses_d & F.col("d_err").isNotNull(), F.col("d_err"))
        .when(n.isNull(), F.lit(NULL_NUMERATOR))
        .when(uses_d & d.isNull(), F.lit(NULL_DENOMINATOR))
        .when((chk == "p2p_percent") & (n == 0), F.lit(ZERO_NUMERATOR))
        .when((chk == "standard_percent") & (d == 0), F.lit(ZERO_DENOMINATOR))
        .when((chk == "variance") & ~warm & b.isNull(), F.lit(BASELINE_NULL))
        .when((chk == "variance") & ~warm & (b == 0), F.lit(BASELINE_ZERO))
    )
    result = (
        F.when(chk.isin("standard_count", "p2p_count"), n)
        .when(chk == "standard_percent", r2(F.lit(100.0) * F.try_divide(n, d)))
        .when(chk == "p2p_percent", r2(F.lit(100.0) * F.try_divide(d, n)))
        .when((chk == "variance") & ~warm, variance_change(n, b))
    )
    denominator = (
        F.when(uses_d, d).when((chk == "variance") & ~warm, b)
    )
    ok = F.col("error_code").isNull()
    graded = joined.withColumn("error_code", error).select(
        *keys,
        F.when(ok, n).alias("numerator_result"),
        F.when(ok, denominator).alias("denominator_result"),
        F.when(ok, result).alias("rule_result"),
        "amber",
        "red",
        "error_code",
        F.least("n_started", "d_started").alias("started"),
        F.greatest("n_ended", "d_ended").alias("ended"),
        F.coalesce(F.col("n_seconds") + F.col("d_seconds"), "n_seconds", "d_seconds").alias("seconds"),
        F.nullif(F.concat_ws("; ", F.array_distinct(F.array("n_text", F.when(uses_d, F.col("d_text"))))), F.lit("")).alias(
            "error_text"
        ),
    )
    return graded.withColumn(
        "result_rag", F.when(ok, grade("rule_result", "amber", "red"))
    )


def failed_outcomes(checked_rules: DataFrame) -> DataFrame:
    """One outcome row per rule id that failed validation: its code and NULL results."""
    invalid = (
        checked_rules.filter(F.col("error_code").isNotNull())
        .groupBy("rule_id")
        .agg(F.min("error_code").alias("error_code"))
    )
    return invalid.select(
        "rule_id",
        *[F.lit(None).cast("double").alias(c) for c in ("numerator_result", "denominator_result", "rule_result")],
        F.lit(None).cast("bigint").alias("amber"),
        F.lit(None).cast("bigint").alias("red"),
        "error_code",
        F.lit(None).cast("timestamp").alias("started"),
        F.lit(None).cast("timestamp").alias("ended"),
        F.lit(None).cast("double").alias("seconds"),
        F.lit(None).cast("string").alias("error_text"),
        F.lit(None).cast("string").alias("result_rag"),
    )


def evaluate_rules(
    spark: SparkSession,
    checked_rules: DataFrame,
    history: DataFrame,
    as_of,
    time_limit: float | None = None,
) -> DataFrame:
    """Evaluate active, validated rules; one row per distinct rule id.

    ``checked_rules`` is the output of ``validate_rules`` limited to the rules
    to run. Rules with a validation error are reported with that code and are
    not run. Valid rules run their SQL (identical text once), Variance rules
    read ``history``, and each is graded or failed on its own.
    A query that runs for more than ``time_limit`` seconds fails its rules with ``TIMEOUT``.
    Output: the outcome columns plus the rule's thresholds and the times of its own queries.
    """
    valid = checked_rules.filter(F.col("error_code").isNull()).drop("error_code")
    metrics = evaluate_metrics(spark, rule_metric_requests(valid, "needed"), time_limit)
    variance_rules = valid.filter(is_variance())
    warm = variance_warmup(variance_rules, history, as_of)
    base = variance_baseline(variance_rules, history, as_of)
    baseline = warm.select("rule_id", "in_warmup").join(base.select("rule_id", "baseline"), "rule_id", "left")
    graded = grade_rules(valid, metrics, baseline)
    return graded.unionByName(failed_outcomes(checked_rules))


def outcome(evaluated: DataFrame, kind: str | None = None, rules: DataFrame | None = None) -> DataFrame:
    """The outcome columns, optionally only for rules running one kind of check."""
    out = evaluated
    if kind is not None and rules is not None:
        ids = rules.filter(F.col("error_code").isNull() & (check_kind() == kind)).select("rule_id")
        out = out.join(ids, "rule_id", "left_semi")
    return out.select(*OUTCOME_COLUMNS)
