"""Views over stored run history: grade flips, failures, durations, trends and gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ragline.functions import r2, severity, trim_ws, utc_date
from ragline.operators.catalog import is_active, unique_rules
from ragline.operators.health import latest_results
from ragline.operators.snapshot import HEALTH_KEYS, attach_tables

# Stored history rows of one rule, oldest first.
HISTORY_ORDER = ("snapshot_date", "run_seq", "execution_start", "execution_id")


def grade_change_events(results: DataFrame) -> DataFrame:
    """Each stored result whose grade differs from the rule's previous result.

    Ordering a rule's whole history in one window would put a rule holding a
    large share of all rows into one task. Instead rows are ordered within
    their (rule, day), and the grade before a day's first row is the last grade
    of the rule's previous day, looked up over one row per (rule, day).
    """
    rows = results.dropDuplicates().select(
        "rule_id", "execution_id", "snapshot_date", "run_seq", "execution_start", "result_rag"
    )
    in_day = Window.partitionBy("rule_id", "snapshot_date").orderBy(
        F.col("run_seq").asc(), F.col("execution_start").asc(), F.col("execution_id").asc()
    )
    ordered = rows.withColumns(
        {"_pos": F.row_number().over(in_day), "_prev_in_day": F.lag("result_rag").over(in_day)}
    )
    day_last = rows.groupBy("rule_id", "snapshot_date").agg(
        F.max_by("result_rag", F.struct("run_seq", "execution_start", "execution_id")).alias("_last")
    )
    by_day = Window.partitionBy("rule_id").orderBy("snapshot_date")
    day_prev = day_last.select(
        "rule_id",
        "snapshot_date",
        F.lag("_last").over(by_day).alias("_prev_day"),
        (F.row_number().over(by_day) > 1).alias("_has_prev_day"),
    )
    joined = ordered.join(day_prev, ["rule_id", "snapshot_date"])
    first_of_day = F.col("_pos") == 1
    has_prev = ~first_of_day | F.col("_has_prev_day")
    previous = F.when(first_of_day, F.col("_prev_day")).otherwise(F.col("_prev_in_day"))
    return (
        joined.withColumn("previous_rag", previous)
        .filter(has_prev & ~F.col("previous_rag").eqNullSafe(F.col("result_rag")))
        .select("rule_id", "execution_id", "snapshot_date", "previous_rag", "result_rag")
    )


def rule_failure_history(status: DataFrame) -> DataFrame:
    """Per rule: attempts, failures, first and last failure day, and whether the newest attempt failed.

    One grouped aggregate: the newest run is the largest run_seq, and the
    newest attempt failed when the largest failing run_seq equals it.
    """
    failed = ~F.coalesce(F.col("is_successful") == "Y", F.lit(False))
    return (
        status.dropDuplicates()
        .withColumn("rule_id", trim_ws("rule_id"))
        .groupBy("rule_id")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(failed).alias("failures"),
            F.min(F.when(failed, F.col("snapshot_date"))).alias("first_failure_date"),
            F.max(F.when(failed, F.col("snapshot_date"))).alias("last_failure_date"),
            F.max("run_seq").alias("_newest"),
            F.max(F.when(failed, F.col("run_seq"))).alias("_newest_failed"),
        )
        .select(
            "rule_id",
            "attempts",
            "failures",
            "first_failure_date",
            "last_failure_date",
            F.coalesce(F.col("_newest_failed") == F.col("_newest"), F.lit(False)).alias("newest_failed"),
        )
    )


def rule_duration_by_table(results: DataFrame, rules: DataFrame) -> DataFrame:
    """Per table and day: executions and total, mean and longest duration in seconds."""
    tables = unique_rules(rules).select("rule_id", "data_schema", "data_table")
    return (
        results.dropDuplicates()
        .withColumn("rule_id", trim_ws("rule_id"))
        .join(tables, "rule_id")
        .groupBy("data_schema", "data_table", "snapshot_date")
        .agg(
            F.count(F.lit(1)).alias("executions"),
            F.sum("execution_duration_seconds").alias("total_seconds"),
            F.avg("execution_duration_seconds").alias("mean_seconds"),
            F.max("execution_duration_seconds").alias("max_seconds"),
        )
    )


def table_health_timeline(table_health: DataFrame) -> DataFrame:
    """Per table and day, the overall health of the day's last health run.

    When differing rows share the last run, the worst overall grade is kept.
    days_since_green counts days back to the latest Green day, this day included.
    """
    day_keys = [*HEALTH_KEYS, "snapshot_date"]
    pick = F.max(
        F.struct(
            F.col("run_seq"),
            F.coalesce(severity("overall_table_health"), F.lit(0)).alias("sev"),
            F.col("overall_table_health"),
            F.col("data_element_table_health"),
            F.col("table_load_health"),
        )
    ).alias("_last")
    per_day = table_health.groupBy(*day_keys).agg(pick).select(
        *day_keys,
        F.col("_last.overall_table_health").alias("overall_table_health"),
        F.col("_last.data_element_table_health").alias("data_element_table_health"),
        F.col("_last.table_load_health").alias("table_load_health"),
    )
    w = Window.partitionBy(*HEALTH_KEYS).orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, 0)
    last_green = F.max(F.when(F.col("overall_table_health") == "Green", F.col("snapshot_date"))).over(w)
    return per_day.withColumn("days_since_green", F.datediff(F.col("snapshot_date"), last_green))


def critical_element_grades(results: DataFrame, rules: DataFrame) -> DataFrame:
    """Latest grades of rules on critical data elements, counted per table."""
    critical = unique_rules(rules).filter(F.lower(F.col("cde_flag")) == "y").select("rule_id")
    latest = latest_results(results, rules).join(critical, "rule_id", "left_semi")
    g = F.col("result_rag")
    return (
        latest.groupBy("data_schema", "data_table")
        .agg(
            F.count_distinct("rule_id").alias("critical_rules"),
            F.count_if(g == "Red").alias("red"),
            F.count_if(g == "Amber").alias("amber"),
            F.count_if(g == "Green").alias("green"),
        )
        .withColumn(
            "worst_rag",
            F.when(F.col("red") > 0, F.lit("Red")).when(F.col("amber") > 0, F.lit("Amber")).otherwise(F.lit("Green")),
        )
    )


def orphan_execution_rows(results: DataFrame, status: DataFrame) -> DataFrame:
    """Execution ids whose result and attempt records disagree.

    Both sides are first reduced to one row per execution id, then matched
    with one full outer join.
    """
    res = results.groupBy("execution_id").agg(F.min("rule_id").alias("r_rule"))
    st = status.groupBy("execution_id").agg(
        F.min("rule_id").alias("s_rule"),
        F.max((F.col("is_successful") == "Y").cast("int")).alias("_any_ok"),
    )
    joined = res.withColumn("_in_r", F.lit(1)).join(st.withColumn("_in_s", F.lit(1)), "execution_id", "full_outer")
    has_res = F.col("_in_r").isNotNull()
    has_st = F.col("_in_s").isNotNull()
    any_ok = F.coalesce(F.col("_any_ok"), F.lit(0)) == 1
    kind = (
        F.when(has_res & ~has_st, F.lit("result_without_status"))
        .when(has_st & any_ok & ~has_res, F.lit("success_without_result"))
        .when(has_res & has_st & ~any_ok, F.lit("failed_with_result"))
    )
    return (
        joined.withColumn("kind", kind)
        .filter(F.col("kind").isNotNull())
        .select("execution_id", "kind", F.least("r_rule", "s_rule").alias("rule_id"))
    )


def refreshed_not_checked(refresh: DataFrame, status: DataFrame, rules: DataFrame) -> DataFrame:
    """Days a table was refreshed but none of its rules was attempted."""
    refreshes = (
        refresh.filter(F.col("refreshed_today_flag") == "Y")
        .select(
            trim_ws("dataset_id").alias("data_schema"),
            trim_ws("table_name").alias("data_table"),
            utc_date("refreshed_at").alias("day"),
        )
        .groupBy("data_schema", "data_table", "day")
        .agg(F.count(F.lit(1)).alias("refresh_events"))
    )
    checks = (
        status.select(trim_ws("rule_id").alias("rule_id"), F.col("snapshot_date").alias("day"))
        .distinct()
        .join(rules.select("rule_id", "data_schema", "data_table"), "rule_id")
        .select("data_schema", "data_table", "day")
        .distinct()
    )
    return refreshes.join(checks, ["data_schema", "data_table", "day"], "left_anti")


def table_freshness(refresh: DataFrame, status: DataFrame, rules: DataFrame) -> DataFrame:
    """Per refreshed table: its last refresh day, its last checked day and the days between.

    A table is named by trimmed (dataset_id, table_name) of events flagged
    exactly 'Y'; its checks are status rows whose rule (trimmed catalog) names
    it. days_behind is NULL when the table was never checked.
    """
    refreshed = (
        refresh.filter(F.col("refreshed_today_flag") == "Y")
        .groupBy(trim_ws("dataset_id").alias("data_schema"), trim_ws("table_name").alias("data_table"))
        .agg(
            F.max(utc_date("refreshed_at")).alias("last_refresh_date"),
            F.count_distinct(utc_date("refreshed_at")).alias("refresh_days"),
        )
    )
    checked = (
        status.select(trim_ws("rule_id").alias("rule_id"), "snapshot_date")
        .groupBy("rule_id")
        .agg(F.max("snapshot_date").alias("_last"))
        .join(rules.select("rule_id", "data_schema", "data_table"), "rule_id")
        .groupBy("data_schema", "data_table")
        .agg(F.max("_last").alias("last_checked_date"))
    )
    return refreshed.join(checked, ["data_schema", "data_table"], "left").select(
        "data_schema",
        "data_table",
        "last_refresh_date",
        "refresh_days",
        "last_checked_date",
        F.datediff("last_refresh_date", "last_checked_date").alias("days_behind"),
    )


def red_streaks(results: DataFrame) -> DataFrame:
    """Per rule: results, Red results, the longest run of consecutive Red results and the current one.

    Positions in a rule's history come from per-day ordering plus running day
    offsets (no window over a rule's whole history). Consecutive Red rows share
    ``position - position among Red rows``, so each streak is one group.
    """
    from ragline.operators.variance import history_positions

    rows = history_positions(results.dropDuplicates().withColumn("rule_id", trim_ws("rule_id")))
    totals = rows.groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("results"),
        F.count_if(F.col("result_rag") == "Red").alias("red_results"),
        F.max("_pos").alias("_last"),
    )
    red = history_positions(
        rows.filter(F.col("result_rag") == "Red").withColumnRenamed("_pos", "_all_pos")
    ).withColumn("_island", F.col("_all_pos") - F.col("_pos"))
    islands = red.groupBy("rule_id", "_island").agg(
        F.count(F.lit(1)).alias("_len"), F.max("_all_pos").alias("_end")
    )
    return (
        totals.join(islands, "rule_id", "left")
        .groupBy("rule_id", "results", "red_results")
        .agg(
            F.coalesce(F.max("_len"), F.lit(0)).alias("longest_red_streak"),
            F.coalesce(F.max(F.when(F.col("_end") == F.col("_last"), F.col("_len"))), F.lit(0)).alias(
                "current_red_streak"
            ),
        )
    )


def dimension_scorecard(rules: DataFrame, results: DataFrame, status: DataFrame) -> DataFrame:
    """Per table and quality dimension: active rules by their outcome in the table's newest run.

    A rule is red, amber or green by its worst result in that run, failed if it was only attempted,
    and not_run if it wasn't. Rules whose id is on several catalog rows have no table and aren't counted.
    """
    table = ["data_schema", "data_table"]
    newest = attach_tables(status, rules).groupBy(*table).agg(F.max("run_seq").alias("run_seq"))
    active = unique_rules(rules).filter(is_active()).select("rule_id", *table, "dq_dimension")
    same_table = [F.col(f"r.{c}").eqNullSafe(F.col(f"n.{c}")) for c in table]
    due = active.alias("r").join(newest.alias("n"), same_table, "left").select("r.*", "n.run_seq")

    attempts = status.select("rule_id", "run_seq", F.lit(0).alias("worst"))
    graded = results.select("rule_id", "run_seq", F.coalesce(severity("result_rag"), F.lit(1)).alias("worst"))
    outcomes = (
        attempts.unionByName(graded).withColumn("rule_id", trim_ws("rule_id"))
        .join(due.select("rule_id", "run_seq"), ["rule_id", "run_seq"], "left_semi")
        .groupBy("rule_id").agg(F.max("worst").alias("worst"))
    )
    worst = F.col("worst")
    return (
        due.join(outcomes, "rule_id", "left")
        .groupBy(*table, "dq_dimension")
        .agg(
            F.count(F.lit(1)).alias("rules"),
            F.count_if(worst == 1).alias("green"),
            F.count_if(worst == 2).alias("amber"),
            F.count_if(worst == 3).alias("red"),
            F.count_if(worst == 0).alias("failed"),
            F.count_if(worst.isNull()).alias("not_run"),
        )
        .withColumn("green_pct", r2(F.lit(100.0) * F.col("green") / F.col("rules")))
    )


def threshold_proposal(results: DataFrame, amber_one_in: int = 20, red_one_in: int = 100) -> DataFrame:
    """Per rule, the smallest integer thresholds that at most one in 20 (amber) and one in 100 (red) of its results reach.

    Thresholds are integers, so a result counts by its floor. Floors are counted first in blocks of
    4096 and then one by one inside the block that holds the threshold: no window ever holds
    more than a rule's blocks or one block, however many results a rule has. Results beyond what a
    threshold can be count as the nearest value that it can.
    """
    value = F.col("rule_result")
    finite = results.filter(value.isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf"))).distinct()
    # The largest double below 2^63, so that one more is still a BIGINT.
    edge = F.lit(float(2**63 - 1024))
    nearest = F.greatest(F.least(value, edge), -edge)
    floors = finite.groupBy(trim_ws("rule_id").alias("rule_id"), F.floor(nearest).alias("floor")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(value >= F.least("amber_threshold", "red_threshold")).alias("now"),
    ).withColumn("block", F.floor(F.col("floor") / 4096))
    totals = floors.groupBy("rule_id").agg(F.sum("n").alias("results"), F.sum("now").alias("alerts_now"))

    blocks = floors.groupBy("rule_id", "block").agg(F.sum("n").alias("n"))
    higher_blocks = Window.partitionBy("rule_id").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    higher_floors = Window.partitionBy("rule_id", "block").orderBy(F.desc("floor")).rowsBetween(Window.unboundedPreceding, -1)

    def holding(rows: DataFrame, above, one_in: int) -> DataFrame:
        """The rows at which the results counted from the top first exceed the allowed number."""
        allowed = F.floor(F.col("results") / one_in)
        return rows.withColumn("above", above).filter((F.col("above") <= allowed) & (F.col("above") + F.col("n") > allowed))

    def proposal(one_in: int, threshold: str, alerts: str) -> DataFrame:
        block = holding(blocks.join(totals, "rule_id"), F.coalesce(F.sum("n").over(higher_blocks), F.lit(0)), one_in)
        inside = floors.select("rule_id", "block", "floor", "n").join(
            block.select("rule_id", "block", "results", F.col("above").alias("before")), ["rule_id", "block"])
        found = holding(inside, F.col("before") + F.coalesce(F.sum("n").over(higher_floors), F.lit(0)), one_in)
        return found.select("rule_id", (F.col("floor") + 1).alias(threshold), F.col("above").alias(alerts))

    return (
        totals.join(proposal(amber_one_in, "proposed_amber", "alerts_proposed"), "rule_id")
        .join(proposal(red_one_in, "proposed_red", "_red_alerts"), "rule_id")
        .select("rule_id", "results", "proposed_amber", "proposed_red", "alerts_now", "alerts_proposed")
    )
