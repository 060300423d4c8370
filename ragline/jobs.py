"""Batch jobs over a folder of tables, one per query the engine offers.

Every job takes a SparkSession and the folder holding the control tables
(``rule_definition``, ``rule_results``, ``execution_status``,
``element_health``, ``table_health``, ``refresh_metadata``,
``table_run_state``) and the monitored tables, each stored as
``<table>.parquet``. Jobs that write keep their outputs in a fresh folder
under the session's ``spark.checkpoint.dir`` and return what they read back.

Day parameters default to the days the stored history is usually inspected
on: runs and reruns on the day after the last stored run, reports on the
last day with complete history.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragline.functions import grade
from ragline.operators import catalog as cat
from ragline.operators import (
    archive, checks, expressions, health, history, invariants, orders, recon, shift, snapshot, summary, variance,
)
from ragline.operators.metrics import evaluate_metrics, rule_metric_requests, scalar_sql_metric
from ragline.operators.outputs import build_result_rows, build_status_rows, failure_reasons
from ragline.plans import backfill
from ragline.plans import run as runs
from ragline.session import cut_lineage, new_work_folder
from ragline.sources.store import RunStore
from ragline.sources.tables import TableFolder

RUN_DAY = "2024-03-31"
SUMMARY_DAY = "2024-03-30"
RECON_DAY = "2024-03-23"
RERUN_TABLES = (("staging", "stg_orders"), ("sales", "dw_orders"))
ORDER_SEGMENTS = ("order_status", "currency", "country_code", "channel")
WATCHED_TABLES = ("stg_orders", "dw_orders", "orders", "lineitem", "customer", "part", "supplier", "nation", "events")


def _folder(spark: SparkSession, folder: str) -> TableFolder:
    return TableFolder(spark, folder)


def _rules(tf: TableFolder) -> DataFrame:
    """Trimmed, validated catalog rows with their place in file order."""
    return cat.validate_rules(cat.normalize_rules(tf.catalog()))


def _runnable(tf: TableFolder) -> DataFrame:
    """Active rules with no validation error."""
    rules = _rules(tf)
    return cat.active_rules(rules).filter(F.col("error_code").isNull())


# -- catalog ---------------------------------------------------------------


def rule_catalog_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog as stored, with declared names and types."""
    return _folder(spark, folder).read("rule_definition")


def normalize_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalog row with all text fields except the SQL trimmed."""
    return cat.normalize_rules(_folder(spark, folder).read("rule_definition"))


def validate_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Each catalog row's trimmed id and first validation error (NULL when valid)."""
    return _rules(_folder(spark, folder)).select("rule_id", "error_code")


def catalog_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Trim and validate the catalog; write valid rules and a quarantine of invalid ones."""
    tf = _folder(spark, folder)
    ingested = cat.catalog_ingest(tf.read("rule_definition"))
    out = new_work_folder(spark, "catalog")
    cat.write_ingested(ingested, f"{out}/rules", f"{out}/quarantine")
    return ingested.select(
        "rule_id", "data_schema", "data_table", "data_column", "rule_behavior", "threshold_type",
        "amber", "red", "is_active", "error_code",
    )


def active_rules(spark: SparkSession, folder: str, tables: Iterable[tuple[str, str]] | None = None) -> DataFrame:
    """Rules whose trimmed status is exactly 'Active', on the given tables (default all)."""
    rules = cat.normalize_rules(_folder(spark, folder).read("rule_definition"))
    wanted = None if tables is None else cat.tables_frame(spark, tables)
    return cat.active_rules(rules, wanted).select("rule_id", "data_schema", "data_table", "data_column")


def rule_level_label(spark: SparkSession, folder: str) -> DataFrame:
    """'Table' for rules without a column, else 'Data Element'."""
    rules = cat.normalize_rules(_folder(spark, folder).read("rule_definition"))
    return rules.select("rule_id", cat.rule_level("data_column").alias("rule_level"))


def table_id_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The smallest catalog id of each table's table-level rules."""
    return cat.table_id_lookup(cat.normalize_rules(_folder(spark, folder).read("rule_definition")))


# -- pending tables and processed state -------------------------------------


def pending_tables(spark: SparkSession, folder: str, as_of: str = RUN_DAY) -> DataFrame:
    """Tables refreshed on ``as_of`` and registered as not yet processed."""
    tf = _folder(spark, folder)
    return runs.pending_tables(tf.read("refresh_metadata"), tf.read("table_run_state"), as_of)


def mark_tables_processed(
    spark: SparkSession, folder: str, as_of: str = RUN_DAY, tables: Iterable[tuple[str, str]] | None = None
) -> DataFrame:
    """Record tables as processed on ``as_of`` and return every registered table's state.

    The default list is the tables pending on ``as_of``.
    """
    tf = _folder(spark, folder)
    state = tf.read("table_run_state")
    if tables is None:
        marked = runs.pending_tables(tf.read("refresh_metadata"), state, as_of)
    else:
        marked = cat.tables_frame(spark, tables)
    store = RunStore(spark, new_work_folder(spark, "processed"))
    store.record_processed(marked.withColumn("processed_date", F.lit(as_of).cast("date")))
    return runs.processed_state(state, store.processed_tables(as_of))


# -- latest flags -----------------------------------------------------------


def latest_rule_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Every status row with its latest flag derived from its table's newest run.

    The whole stored history of results and status is written anew, with right
    flags, to a fresh folder under the shared folder.
    """
    tf = _folder(spark, folder)
    rules = cat.normalize_rules(tf.read("rule_definition"))
    status = tf.read("execution_status")
    out = new_work_folder(spark, "latest-flags")
    snapshot.rewrite_latest_flags(tf.read("rule_results"), status, rules, f"{out}/rule_results")
    snapshot.rewrite_latest_flags(status, status, rules, f"{out}/execution_status")
    return snapshot.latest_rule_snapshot(status, rules)


def latest_health_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Every health row with its latest flag derived from its table's newest health run."""
    tf = _folder(spark, folder)
    return snapshot.latest_health_snapshot(tf.read("element_health"), tf.read("table_health"))


def latest_flag_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per output table, stored latest flags that disagree with the derived ones."""
    tf = _folder(spark, folder)
    rules = cat.normalize_rules(tf.read("rule_definition"))
    return snapshot.latest_flag_audit(
        tf.read("rule_results"), tf.read("execution_status"), tf.read("element_health"), tf.read("table_health"), rules
    )


# -- appending outputs ------------------------------------------------------


def append_run_output(spark: SparkSession, folder: str, as_of: str = SUMMARY_DAY) -> DataFrame:
    """Append the day's result and status rows to stored history and read the history back.

    Rows dated ``as_of`` form the batch and all others the history.
    """
    tf = _folder(spark, folder)
    day = F.col("snapshot_date") == F.lit(as_of).cast("date")
    results, status = tf.read("rule_results"), tf.read("execution_status")
    store = RunStore(
        spark,
        new_work_folder(spark, "append"),
        base={"rule_results": results.filter(~day), "execution_status": status.filter(~day)},
    )
    batch_r, batch_s = results.filter(day), status.filter(day)
    store.write_output("rule_results", batch_r)
    store.write_output("execution_status", batch_s)
    batch_runs = batch_s.select("run_seq").unionByName(batch_r.select("run_seq")).distinct()
    store.commit(batch_runs.select("run_seq", F.lit(as_of).cast("date").alias("snapshot_date"),
                                   *[F.lit(None).cast("string").alias(c) for c in ("data_source", "data_schema", "data_table")]))
    return store.read("rule_results").select(
        "rule_id", "execution_id", "snapshot_date", "rule_result", "result_rag", "run_seq"
    )


def append_health(spark: SparkSession, folder: str) -> DataFrame:
    """Append the newest day's health rows to stored health history and read table health back."""
    tf = _folder(spark, folder)
    element, table = tf.read("element_health"), tf.read("table_health")
    newest = table.agg(F.max("snapshot_date")).first()[0]
    day = F.col("snapshot_date") == F.lit(newest).cast("date")
    store = RunStore(
        spark,
        new_work_folder(spark, "health"),
        base={"element_health": element.filter(~day), "table_health": table.filter(~day)},
    )
    batch_e, batch_t = element.filter(day), table.filter(day)
    store.write_output("element_health", batch_e)
    store.write_output("table_health", batch_t)
    batch_runs = batch_e.select("run_seq").unionByName(batch_t.select("run_seq")).distinct()
    if not batch_runs.isEmpty():
        store.commit(batch_runs.select("run_seq", F.lit(newest).cast("date").alias("snapshot_date"),
                                       *[F.lit(None).cast("string").alias(c) for c in ("data_source", "data_schema", "data_table")]))
    return store.read("table_health").select(
        "data_source", "data_schema", "data_table", "snapshot_date", "overall_table_health", "run_seq"
    )


# -- metrics and checks -----------------------------------------------------


def scalar_sql_metric_job(spark: SparkSession, folder: str) -> DataFrame:
    """Numerator and denominator metrics of every valid active rule."""
    tf = _folder(spark, folder)
    return scalar_sql_metric(tf.rule_session(), _runnable(tf))


def rag_grade(spark: SparkSession, folder: str) -> DataFrame:
    """Stored results graded again against their own thresholds."""
    results = _folder(spark, folder).read("rule_results")
    return results.select(
        "execution_id", "rule_result", "amber_threshold", "red_threshold",
        grade("rule_result", "amber_threshold", "red_threshold").alias("grade"),
    )


def rule_time_limit(spark: SparkSession, folder: str, limit: float = 60.0, as_of: str = RUN_DAY,
                    catalog: DataFrame | None = None) -> DataFrame:
    """Evaluate all active rules, each query for at most ``limit`` seconds; return outcomes with each rule's own time.

    Results and attempts are stored with these times. ``catalog`` replaces the folder's own rules.
    """
    tf = _folder(spark, folder)
    active = cat.active_rules(cat.validate_rules(cat.normalize_rules(tf.catalog() if catalog is None else catalog)))
    evaluated = cut_lineage(checks.evaluate_rules(tf.rule_session(), active, tf.read("rule_results"), as_of, limit))
    store, run_seq = RunStore(spark, new_work_folder(spark, "timed")), _next_run_seq(tf)
    store.write_output("rule_results", build_result_rows(evaluated, cat.first_rule_rows(active), as_of, run_seq))
    store.write_output("execution_status", build_status_rows(evaluated, as_of, run_seq))
    run = spark.createDataFrame([(run_seq, as_of)], "run_seq bigint, day string")
    store.commit(run.select("run_seq", F.col("day").cast("date").alias("snapshot_date")))
    return evaluated.select("rule_id", "rule_result", "result_rag", "error_code", F.col("seconds").alias("duration_seconds"))


def schema_qualified_rules(spark: SparkSession, folder: str, table: str, schemas: Mapping[str, str]) -> DataFrame:
    """Metrics of the rules on ``table``, measured once for each schema that has a table of this name.

    ``schemas`` gives the Parquet path of the table in each schema. Rule SQL that names it without a schema is read
    as if it named each of them in turn; all other tables keep their names.
    """
    tf = _folder(spark, folder)
    sql = tf.rule_session({schema: {table: path} for schema, path in schemas.items()})
    rules = _runnable(tf).filter(F.col("data_table") == table)
    requests = rule_metric_requests(rules)
    each = spark.createDataFrame([(s,) for s in schemas], "data_schema string")
    named = F.regexp_replace("sql_text", F.lit(rf"(?i)(?<![\w.`]){re.escape(table)}(?![\w`])"), F.concat("data_schema", F.lit(f".{table}")))
    metrics = evaluate_metrics(sql, requests.crossJoin(F.broadcast(each)).withColumn("sql_text", named))
    return metrics.select("rule_id", "role", "data_schema", "value", "error_code")


def _evaluate(spark: SparkSession, folder: str, as_of: str = RUN_DAY):
    tf = _folder(spark, folder)
    rules = _rules(tf)
    active = cat.active_rules(rules)
    evaluated = checks.evaluate_rules(tf.rule_session(), active, tf.read("rule_results"), as_of)
    return tf, rules, active, evaluated


def _check_kind_job(kind: str):
    def job(spark: SparkSession, folder: str, as_of: str = RUN_DAY) -> DataFrame:
        tf = _folder(spark, folder)
        # Validation sees the whole catalog (repeated ids); only this kind's rules run.
        rules = cat.active_rules(_rules(tf))
        chosen = rules.filter(F.col("error_code").isNull() & (cat.check_kind() == kind))
        evaluated = checks.evaluate_rules(tf.rule_session(), chosen, tf.read("rule_results"), as_of)
        return checks.outcome(evaluated)

    job.__name__ = kind
    job.__doc__ = f"Outcome of every valid active rule that runs the {kind.replace('_', ' ')} check."
    return job


standard_count = _check_kind_job("standard_count")
standard_percent = _check_kind_job("standard_percent")
p2p_count = _check_kind_job("p2p_count")
p2p_percent = _check_kind_job("p2p_percent")
variance_check = _check_kind_job("variance")
variance_check.__name__ = "variance_check"


def evaluate_rules(spark: SparkSession, folder: str, as_of: str = RUN_DAY) -> DataFrame:
    """Outcome of every active rule: graded, or failed with an error code."""
    _, _, _, evaluated = _evaluate(spark, folder, as_of)
    return checks.outcome(evaluated)


def scalar_rule_evaluation(spark: SparkSession, folder: str, as_of: str = RUN_DAY) -> DataFrame:
    """Evaluate all active rules and write one result or one failure per rule; return the status rows."""
    store = RunStore(spark, new_work_folder(spark, "evaluation"))
    tf, rules, active, evaluated = _evaluate(spark, folder, as_of)
    run_seq = _next_run_seq(tf)
    owner = cat.first_rule_rows(active)
    results = build_result_rows(evaluated, owner, as_of, run_seq)
    status = build_status_rows(evaluated, as_of, run_seq)
    store.write_output("rule_results", results)
    store.write_output("execution_status", status)
    store.commit(status.select("run_seq").distinct().select(
        "run_seq", F.lit(as_of).cast("date").alias("snapshot_date"),
        *[F.lit(None).cast("string").alias(c) for c in ("data_source", "data_schema", "data_table")]))
    stored = store.read("execution_status")
    return stored.join(store.read("rule_results").select("execution_id", "rule_result", "result_rag"),
                       "execution_id", "left").select(
        "rule_id", "is_successful", "error_code", "rule_result", "result_rag")


def _next_run_seq(tf: TableFolder) -> int:
    top = (
        tf.read("rule_results").select("run_seq")
        .unionByName(tf.read("execution_status").select("run_seq"))
        .agg(F.max("run_seq"))
        .first()[0]
    )
    return 0 if top is None else int(top) + 1


def build_result_rows_job(spark: SparkSession, folder: str, as_of: str = RUN_DAY, run_seq: int | None = None) -> DataFrame:
    """Result rows of a run of every active rule (successful rules only)."""
    tf, rules, active, evaluated = _evaluate(spark, folder, as_of)
    seq = _next_run_seq(tf) if run_seq is None else run_seq
    return build_result_rows(evaluated, cat.first_rule_rows(active), as_of, seq)


def build_status_rows_job(spark: SparkSession, folder: str, as_of: str = RUN_DAY, run_seq: int | None = None) -> DataFrame:
    """Status rows of a run of every active rule: success, or failure with code and message."""
    tf, rules, active, evaluated = _evaluate(spark, folder, as_of)
    seq = _next_run_seq(tf) if run_seq is None else run_seq
    return build_status_rows(evaluated, as_of, seq)


def _variance_rules(tf: TableFolder) -> DataFrame:
    return _runnable(tf).filter(cat.is_variance())


def variance_warmup(spark: SparkSession, folder: str, as_of: str = RUN_DAY) -> DataFrame:
    """Each valid active Variance rule's history length and warm-up flag."""
    tf = _folder(spark, folder)
    return variance.variance_warmup(_variance_rules(tf), tf.read("rule_results"), as_of)


def variance_baseline(spark: SparkSession, folder: str, as_of: str = RUN_DAY) -> DataFrame:
    """The baseline of each Variance rule out of warm-up."""
    tf = _folder(spark, folder)
    return variance.variance_baseline(_variance_rules(tf), tf.read("rule_results"), as_of)


def variance_history_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored Variance result replayed against the rows before it."""
    tf = _folder(spark, folder)
    rules = _rules(tf).filter(cat.is_variance() & F.col("error_code").isNull())
    return variance.variance_history_backfill(rules, tf.read("rule_results"))


# -- health -----------------------------------------------------------------


def _latest(tf: TableFolder) -> DataFrame:
    rules = cat.normalize_rules(tf.read("rule_definition"))
    return health.latest_results(tf.read("rule_results"), rules)


def element_health_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Column health from each table's latest results."""
    return health.element_health_rollup(_latest(_folder(spark, folder)))


def table_element_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per table, the worst grade of its latest stored column health."""
    return health.table_element_health(_folder(spark, folder).read("element_health"))


def table_load_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per table, counts and worst grade of its latest table-level results."""
    return health.table_load_health(_latest(_folder(spark, folder)))


def overall_table_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per table with column health, the worse of column and load health."""
    tf = _folder(spark, folder)
    out = health.overall_table_health(
        health.table_element_health(tf.read("element_health")), health.table_load_health(_latest(tf))
    )
    return out.select(
        "data_source", "data_schema", "data_table", "snapshot_date", "data_element_table_health",
        "table_load_health", "tl_green_rules", "tl_amber_rules", "tl_red_rules", "tl_total_rules",
        "overall_table_health",
    )


def table_health_include_load_only(spark: SparkSession, folder: str) -> DataFrame:
    """Table health that also keeps tables with only table-level rules."""
    tf = _folder(spark, folder)
    out = health.table_health_include_load_only(
        health.table_element_health(tf.read("element_health")), health.table_load_health(_latest(tf))
    )
    return out.select(
        "data_source", "data_schema", "data_table", "snapshot_date", "data_element_table_health",
        "table_load_health", "overall_table_health",
    )


def health_history_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Column health recomputed for every stored run and compared with what was stored."""
    tf = _folder(spark, folder)
    rules = cat.normalize_rules(tf.read("rule_definition"))
    return health.health_history_backfill(tf.read("rule_results"), rules, tf.read("element_health"))


def health_rollup_run(spark: SparkSession, folder: str, tables: Iterable[tuple[str, str]] | None = None) -> DataFrame:
    """Roll the latest results of the given tables (default all) into stored health; return table health."""
    tf = _folder(spark, folder)
    rules = cat.normalize_rules(tf.read("rule_definition"))
    latest = _latest(tf)
    if tables is not None:
        latest = latest.join(cat.tables_frame(spark, tables), ["data_schema", "data_table"], "left_semi")
    element_rows, table_rows = health.run_health(latest, cat.table_id_lookup(rules))
    store = RunStore(spark, new_work_folder(spark, "rollup"),
                     base={"element_health": tf.read("element_health"), "table_health": tf.read("table_health")})
    wrote_e = store.write_output("element_health", element_rows)
    wrote_t = store.write_output("table_health", table_rows)
    if wrote_e or wrote_t:
        store.commit(table_rows.select("run_seq", "snapshot_date", "data_source", "data_schema", "data_table"))
    return table_rows.select(
        "data_source", "data_schema", "data_table", "snapshot_date", "data_element_table_health",
        "table_load_health", "overall_table_health",
    )


def critical_element_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Latest grades of rules on critical data elements, counted per table."""
    tf = _folder(spark, folder)
    rules = cat.normalize_rules(tf.read("rule_definition"))
    return history.critical_element_grades(tf.read("rule_results"), rules)


# -- summaries --------------------------------------------------------------


def _summary(tf: TableFolder, as_of: str) -> DataFrame:
    rules = cat.normalize_rules(tf.catalog())
    return summary.execution_summary(summary.day_attempts(tf.read("execution_status"), rules, as_of))


def execution_summary(spark: SparkSession, folder: str, as_of: str = SUMMARY_DAY) -> DataFrame:
    """Per schema and table: rules attempted, succeeded and failed on ``as_of``."""
    return _summary(_folder(spark, folder), as_of)


def execution_totals(spark: SparkSession, folder: str, as_of: str = SUMMARY_DAY) -> DataFrame:
    """One row: tables, rules attempted, succeeded and failed on ``as_of``."""
    return summary.execution_totals(_summary(_folder(spark, folder), as_of))


def run_summary_report(spark: SparkSession, folder: str, as_of: str = SUMMARY_DAY) -> DataFrame:
    """The run notice: per-table rows and one total row."""
    return summary.run_summary_report(_summary(_folder(spark, folder), as_of))


# -- invariants ---------------------------------------------------------------


def _invariant_job(name: str, table: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return invariants.count_violations(_folder(spark, folder).read(table), name)

    job.__name__ = name
    job.__doc__ = f"Violations of {name} over all stored {table} rows."
    return job


inv_result_green = _invariant_job("inv_result_green", "rule_results")
inv_result_amber = _invariant_job("inv_result_amber", "rule_results")
inv_result_red = _invariant_job("inv_result_red", "rule_results")
inv_element_green = _invariant_job("inv_element_green", "element_health")
inv_element_amber = _invariant_job("inv_element_amber", "element_health")
inv_element_red = _invariant_job("inv_element_red", "element_health")
inv_table_no_load = _invariant_job("inv_table_no_load", "table_health")
inv_load_green = _invariant_job("inv_load_green", "table_health")
inv_load_amber = _invariant_job("inv_load_amber", "table_health")
inv_load_red = _invariant_job("inv_load_red", "table_health")
inv_overall_green = _invariant_job("inv_overall_green", "table_health")
inv_overall_amber_source = _invariant_job("inv_overall_amber_source", "table_health")
inv_overall_amber_no_red = _invariant_job("inv_overall_amber_no_red", "table_health")
inv_overall_red = _invariant_job("inv_overall_red", "table_health")


def output_invariant_report(spark: SparkSession, folder: str) -> DataFrame:
    """Invariants broken at least once, with their violation counts."""
    tf = _folder(spark, folder)
    return invariants.invariant_report(tf.read("rule_results"), tf.read("element_health"), tf.read("table_health"))


# -- reconciliations --------------------------------------------------------


def _recon_inputs(spark: SparkSession, folder: str):
    tf = _folder(spark, folder)
    return tf, cat.normalize_rules(tf.read("rule_definition"))


def recon_refreshed_processed(spark: SparkSession, folder: str, as_of: str = RECON_DAY) -> DataFrame:
    """Tables refreshed on the day against tables marked processed."""
    tf, _ = _recon_inputs(spark, folder)
    return recon.recon_refreshed_processed(tf.read("refresh_metadata"), tf.read("table_run_state"), as_of)


def recon_defined_executed(spark: SparkSession, folder: str, as_of: str = RECON_DAY) -> DataFrame:
    """Active rules on the day's processed tables against rules attempted."""
    tf, rules = _recon_inputs(spark, folder)
    return recon.recon_defined_executed(rules, tf.read("execution_status"), as_of)


def recon_success_results(spark: SparkSession, folder: str, as_of: str = RECON_DAY) -> DataFrame:
    """Successful attempts on the day against stored result rows."""
    tf, _ = _recon_inputs(spark, folder)
    return recon.recon_success_results(tf.read("execution_status"), tf.read("rule_results"), as_of)


def recon_element_coverage(spark: SparkSession, folder: str, as_of: str = RECON_DAY) -> DataFrame:
    """Columns in the day's column health against columns of attempted rules."""
    tf, rules = _recon_inputs(spark, folder)
    return recon.recon_element_coverage(tf.read("element_health"), rules, tf.read("execution_status"), as_of)


def recon_table_coverage(spark: SparkSession, folder: str, as_of: str = RECON_DAY) -> DataFrame:
    """Tables in the day's table health against tables of attempted table-level rules."""
    tf, rules = _recon_inputs(spark, folder)
    return recon.recon_table_coverage(tf.read("table_health"), rules, tf.read("execution_status"), as_of)


def recon_rule_totals(spark: SparkSession, folder: str, as_of: str = RECON_DAY) -> DataFrame:
    """Rule totals in the day's health against the day's result rows."""
    tf, _ = _recon_inputs(spark, folder)
    return recon.recon_rule_totals(tf.read("table_health"), tf.read("element_health"), tf.read("rule_results"), as_of)


def daily_reconciliation_report(spark: SparkSession, folder: str, as_of: str = RECON_DAY) -> DataFrame:
    """All six end-of-day checks, one verdict row each."""
    return recon.reconciliation_report(
        [
            recon_refreshed_processed(spark, folder, as_of),
            recon_defined_executed(spark, folder, as_of),
            recon_success_results(spark, folder, as_of),
            recon_element_coverage(spark, folder, as_of),
            recon_table_coverage(spark, folder, as_of),
            recon_rule_totals(spark, folder, as_of),
        ]
    )


# -- history views ----------------------------------------------------------


def grade_change_events(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored result whose grade differs from the rule's previous result."""
    return history.grade_change_events(_folder(spark, folder).read("rule_results"))


def rule_failure_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per rule: attempts, failures and whether its newest attempt failed."""
    return history.rule_failure_history(_folder(spark, folder).read("execution_status"))


def rule_duration_by_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per table and day: total, mean and longest rule execution time."""
    tf = _folder(spark, folder)
    return history.rule_duration_by_table(tf.read("rule_results"), cat.normalize_rules(tf.read("rule_definition")))


def table_health_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Per table and day: overall health of the day's last health run."""
    return history.table_health_timeline(_folder(spark, folder).read("table_health"))


def orphan_execution_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Execution ids whose result and attempt records disagree."""
    tf = _folder(spark, folder)
    return history.orphan_execution_rows(tf.read("rule_results"), tf.read("execution_status"))


def refreshed_not_checked(spark: SparkSession, folder: str) -> DataFrame:
    """Days a table was refreshed but none of its rules was attempted."""
    tf = _folder(spark, folder)
    rules = cat.normalize_rules(tf.read("rule_definition"))
    return history.refreshed_not_checked(tf.read("refresh_metadata"), tf.read("execution_status"), rules)


# -- monitored order tables -------------------------------------------------


def stg_dw_missing_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders found in only one of staging and warehouse."""
    tf = _folder(spark, folder)
    return orders.stg_dw_missing_orders(tf.read("stg_orders"), tf.read("dw_orders"))


def stg_dw_amount_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Orders on both sides whose amounts never agree."""
    tf = _folder(spark, folder)
    return orders.stg_dw_amount_mismatch(tf.read("stg_orders"), tf.read("dw_orders"))


def stg_orders_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column of the staged orders."""
    return orders.completeness_profile(_folder(spark, folder).read("stg_orders"))


def stg_orders_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Staged order ids on more than one row: exact repeats versus re-sent versions."""
    return orders.stg_orders_duplicates(_folder(spark, folder).read("stg_orders"))


def stg_orders_late_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Per order day, staged rows loaded more than two days late."""
    return orders.stg_orders_late_loads(_folder(spark, folder).read("stg_orders"))


# -- whole runs -------------------------------------------------------------


def _run_inputs(tf: TableFolder) -> runs.RunInputs:
    return runs.RunInputs(tf.catalog(), tf.read("refresh_metadata"), tf.read("table_run_state"))


def _history_store(spark: SparkSession, tf: TableFolder, label: str) -> RunStore:
    return RunStore(
        spark,
        new_work_folder(spark, label),
        base={name: tf.read(name) for name in ("rule_results", "execution_status", "element_health", "table_health")},
    )


def scheduled_quality_run(spark: SparkSession, folder: str, as_of: str = RUN_DAY) -> DataFrame:
    """Run the tables pending on ``as_of`` and store all outputs; return the per-table summary."""
    tf = _folder(spark, folder)
    store = _history_store(spark, tf, "scheduled")
    return runs.scheduled_quality_run(tf.rule_session(), store, _run_inputs(tf), as_of)


def forced_table_rerun(
    spark: SparkSession, folder: str, as_of: str = RUN_DAY, tables: Iterable[tuple[str, str]] = RERUN_TABLES
) -> DataFrame:
    """Re-run the named tables on ``as_of``; return their status rows with derived latest flags."""
    tf = _folder(spark, folder)
    store = _history_store(spark, tf, "rerun")
    return runs.forced_table_rerun(tf.rule_session(), store, _run_inputs(tf), cat.tables_frame(spark, tables), as_of)


def resume_after_stop(spark: SparkSession, folder: str, store_root: str, as_of: str = RUN_DAY) -> DataFrame:
    """Finish a run of ``as_of`` that stopped in the store at ``store_root``; return latest outcomes.

    The store keeps the folder's history as its base. Unfinished runs are
    repeated under their own run_seqs and only then marked processed.
    """
    tf = _folder(spark, folder)
    store = RunStore(
        spark,
        store_root,
        base={name: tf.read(name) for name in ("rule_results", "execution_status", "element_health", "table_health")},
    )
    inputs = _run_inputs(tf)
    resumed = runs.resume_unfinished(tf.rule_session(), store, inputs, as_of)
    day = F.col("snapshot_date") == F.lit(as_of).cast("date")
    tables = store.log("run_ledger").filter(day).select("data_schema", "data_table")
    if resumed is not None:
        tables = tables.unionByName(resumed.select("data_schema", "data_table"))
    return runs.latest_outcomes(store, inputs.rules(), tables)


# -- streaming ----------------------------------------------------------------


def refresh_event_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the load events into one summary row per table and refresh day."""
    from ragline.streaming.refresh import refresh_event_dedup as dedup

    tf = _folder(spark, folder)
    work = new_work_folder(spark, "refresh-dedup")
    return dedup(spark, tf.path("refresh_metadata"), f"{work}/summary", f"{work}/checkpoint")


def refresh_triggered_run(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the load events and run each loaded table once per day; summary per table and day."""
    from ragline.streaming.refresh import refresh_triggered_run as triggered

    tf = _folder(spark, folder)
    store = _history_store(spark, tf, "refresh-run")
    return triggered(tf.rule_session(), store, _run_inputs(tf), tf.path("refresh_metadata"), f"{store.root}/checkpoint")


def table_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Per refreshed table: last refresh, last check, and how many days the checks lag."""
    tf = _folder(spark, folder)
    rules = cat.normalize_rules(tf.read("rule_definition"))
    return history.table_freshness(tf.read("refresh_metadata"), tf.read("execution_status"), rules)


def red_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per rule: the longest and the current run of consecutive Red results."""
    return history.red_streaks(_folder(spark, folder).read("rule_results"))


# -- rules given as expressions -----------------------------------------------


def _monitored(tf: TableFolder):
    """Read a monitored table by name; None for a table that the folder doesn't hold."""
    names = set(tf.monitored_names())
    return lambda name: tf.read(name) if name in names else None


def expression_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of every active expression rule; all rules of a table share one read of it."""
    tf = _folder(spark, folder)
    return expressions.expression_rules(spark, tf.read("expression_rule"), _monitored(tf))


def staged_order_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Split the staged orders into clean and quarantined rows; return the orders held back and why.

    Both kinds are written in one pass, to the folders ``rows/quarantined=false`` and ``rows/quarantined=true``. Of the
    rules that share a condition, a row's ``broken_rules`` name the first; the table ``rules`` beside them names all it stands for.
    """
    tf = _folder(spark, folder)
    rules, staged = tf.read("expression_rule"), tf.read("stg_orders")
    conditions = _staged_row_conditions(spark, tf, rules, staged)
    out = new_work_folder(spark, "staged-orders")
    expressions.rules_by_first(spark, conditions).write.parquet(f"{out}/rules")
    judged = expressions.with_broken_rules(staged, expressions.first_rules(conditions))
    judged.write.partitionBy("quarantined").parquet(f"{out}/rows")
    held_back = expressions.quarantine_summary(spark.read.schema(judged.schema).parquet(f"{out}/rows"), "order_id")
    return expressions.with_all_rules(held_back, spark.read.schema("first_rule string, rule_id string").parquet(f"{out}/rules"))


def _staged_row_conditions(spark: SparkSession, tf: TableFolder, rules: DataFrame, staged: DataFrame) -> dict[str, list[str]]:
    """Conditions of bad staged orders with their rules; only rules on single rows are measured for it."""
    outcomes = expressions.expression_rules(spark, rules, _monitored(tf), only_table="stg_orders", only_row_rules=True)
    return expressions.row_conditions(rules, outcomes, "stg_orders", staged)


# -- catalog and history upkeep -------------------------------------------------


def rule_failure_reasons(spark: SparkSession, folder: str, as_of: str = RUN_DAY) -> DataFrame:
    """Why each active rule that failed could not be graded, with the tables its SQL misses."""
    tf, _, active, evaluated = _evaluate(spark, folder, as_of)
    return failure_reasons(tf.rule_session(), cut_lineage(evaluated), active)


def catalog_coverage(spark: SparkSession, folder: str, tables: Iterable[str] = WATCHED_TABLES) -> DataFrame:
    """Columns watched by active rules against the columns that the given tables have."""
    tf = _folder(spark, folder)
    present = {name: tf.read(name).columns for name in tables if name in tf.names}
    return cat.catalog_coverage(cat.normalize_rules(tf.read("rule_definition")), present)


def dimension_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per table and quality dimension: how its active rules fared in the table's newest run."""
    tf = _folder(spark, folder)
    rules = cat.normalize_rules(tf.read("rule_definition"))
    return history.dimension_scorecard(rules, tf.read("rule_results"), tf.read("execution_status"))


def threshold_proposal(spark: SparkSession, folder: str) -> DataFrame:
    """Per rule, thresholds that only its rare results would reach, and the alerts they would give."""
    return history.threshold_proposal(_folder(spark, folder).read("rule_results"))


def history_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Write all four stored outputs anew with right flags and grades; return what changed per day."""
    tf = _folder(spark, folder)
    outputs = {name: tf.read(name) for name in snapshot.GRADES_OF}
    rules = cat.normalize_rules(tf.read("rule_definition"))
    return snapshot.repair_history(outputs, rules, new_work_folder(spark, "repaired"))


def history_archive(spark: SparkSession, folder: str, as_of: str = RUN_DAY, keep_days: int = 30) -> DataFrame:
    """Archive stored outputs older than ``keep_days`` days that nothing needs any more; return what went per day."""
    tf = _folder(spark, folder)
    outputs = {name: tf.read(name) for name in snapshot.GRADES_OF}
    rules = cat.normalize_rules(tf.read("rule_definition"))
    return archive.archive_history(outputs, rules, _variance_rules(tf), as_of, keep_days, new_work_folder(spark, "archive"))


def load_day_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the staged orders and grade each load day by the expression rules on them."""
    from ragline.streaming import loads

    tf = _folder(spark, folder)
    work = new_work_folder(spark, "load-days")
    kept = loads.keep_by_load_day(spark, tf.path("stg_orders"), tf.read("stg_orders").schema, "loaded_at",
                                  f"{work}/rows", f"{work}/checkpoint")
    return loads.load_day_checks(kept, tf.read("expression_rule"), "stg_orders")


def running_rule_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the staged orders and grade the whole table as of each load day, reading each row once."""
    from ragline.streaming import running

    tf = _folder(spark, folder)
    return running.running_rule_grades(
        spark, tf.path("stg_orders"), tf.read("stg_orders").schema, "loaded_at", tf.read("expression_rule"), "stg_orders",
        new_work_folder(spark, "running-grades"))


def order_copy_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that differ between staging and warehouse, with the columns in which they do."""
    tf = _folder(spark, folder)
    return orders.order_copy_diff(tf.read("stg_orders"), tf.read("dw_orders"))


def health_as_seen(spark: SparkSession, folder: str, moment: str = "2024-03-15T12:00:00Z") -> DataFrame:
    """Table health as it was known at an earlier moment, whatever ran later."""
    tf = _folder(spark, folder)
    rules = cat.normalize_rules(tf.read("rule_definition"))
    return health.health_as_seen(tf.read("rule_results"), rules, F.to_timestamp(F.lit(moment))).select(
        "data_source", "data_schema", "data_table", "run_seq", "snapshot_date", "data_element_table_health",
        "table_load_health", "overall_table_health")


def missed_refreshes(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the load events and alert once for each table that stops loading; return all gaps."""
    from ragline.streaming.missed import missed_refreshes as missed

    work = new_work_folder(spark, "missed-loads")
    return missed(spark, _folder(spark, folder).path("refresh_metadata"), f"{work}/out", f"{work}/checkpoint")


def column_shift(spark: SparkSession, folder: str, days_before: int = shift.DAYS_BEFORE) -> DataFrame:
    """How far the staged columns' values on each load day differ from those of the load days before it."""
    staged = _folder(spark, folder).read("stg_orders")
    texts = cut_lineage(shift.text_summary(staged, ORDER_SEGMENTS, "loaded_at"))
    numbers = cut_lineage(shift.number_summary(staged, ["total_amount"], "loaded_at"))
    return shift.column_shift(texts, numbers, days_before)


def breach_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Per rule on single staged orders: in which statuses, currencies, countries and channels its bad rows lie."""
    tf = _folder(spark, folder)
    rules, staged = tf.read("expression_rule"), tf.read("stg_orders")
    return expressions.breach_breakdown(staged, _staged_row_conditions(spark, tf, rules, staged), ORDER_SEGMENTS)


def fill_missing_results(spark: SparkSession, folder: str, as_of: str = RUN_DAY) -> DataFrame:
    """Measure Variance rules on the order tables for past days without a result, and append what was measured."""
    tf = _folder(spark, folder)
    rules = _variance_rules(tf).filter(F.col("data_table").isin(*backfill.LOADED))
    return backfill.fill_missing_results(tf, _history_store(spark, tf, "filled"), rules, as_of)
