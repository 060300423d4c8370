"""Declared schemas of the catalog, the run history and the run store.

Every control table is read with one of these schemas, so a job never depends on
schema inference and always sees the same names and types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(spec: str) -> StructType:
    """Build a StructType from 'name type, name type, ...' (all columns nullable)."""
    types = {
        "string": StringType(),
        "int": IntegerType(),
        "bigint": LongType(),
        "double": DoubleType(),
        "date": DateType(),
        "timestamp": TimestampType(),
        "boolean": BooleanType(),
    }
    fields = []
    for part in spec.split(","):
        name, typ = part.split()
        fields.append(StructField(name, types[typ], True))
    return StructType(fields)


# Text fields of the catalog that are trimmed on read (everything but the SQL).
CATALOG_TEXT_FIELDS = (
    "rule_id",
    "status",
    "data_source",
    "data_schema",
    "data_table",
    "data_column",
    "cde_flag",
    "catalog_id",
    "rule_description",
    "dq_dimension",
    "rule_behavior",
    "rule_type",
    "rule_priority",
    "threshold_type",
    "amber_threshold",
    "red_threshold",
    "variance_type",
    "cde_id",
)

RULE_DEFINITION = _struct(
    "rule_id string, status string, data_source string, data_schema string, data_table string,"
    " data_column string, cde_flag string, catalog_id string, rule_description string,"
    " dq_dimension string, rule_behavior string, rule_type string, rule_priority string,"
    " threshold_type string, amber_threshold string, red_threshold string, variance_type string,"
    " cde_id string, numerator_sql string, denominator_sql string, process_days int"
)

# Rules given as aggregate expressions on their table instead of whole queries.
EXPRESSION_RULE = _struct(
    "rule_id string, status string, data_schema string, data_table string, data_column string,"
    " dq_dimension string, threshold_type string, amber_threshold string, red_threshold string,"
    " numerator_expr string, denominator_expr string"
)

RULE_RESULTS = _struct(
    "rule_id string, rule_level string, execution_id string, snapshot_date date, cde_flag string,"
    " is_latest_snapshot_flag string, execution_start timestamp, execution_end timestamp,"
    " execution_duration_seconds double, numerator_result double, denominator_result double,"
    " rule_result double, threshold_type string, amber_threshold bigint, red_threshold bigint,"
    " result_rag string, run_seq bigint"
)

EXECUTION_STATUS = _struct(
    "execution_id string, rule_id string, snapshot_date date, is_latest_snapshot_flag string,"
    " is_successful string, error_message string, run_seq bigint"
)

# Status rows as this engine writes them: the stored columns plus the error code.
EXECUTION_STATUS_OUT = _struct(
    "execution_id string, rule_id string, snapshot_date date, is_latest_snapshot_flag string,"
    " is_successful string, error_code string, error_message string, run_seq bigint"
)

ELEMENT_HEALTH = _struct(
    "snapshot_date date, pde_id string, data_source string, data_schema string, data_table string,"
    " data_column string, green_rules bigint, amber_rules bigint, red_rules bigint,"
    " total_rules bigint, is_latest_snapshot string, data_element_rag string, run_seq bigint"
)

TABLE_HEALTH = _struct(
    "data_source string, data_schema string, data_table string, snapshot_date date,"
    " data_element_table_health string, table_load_health string, tl_green_rules bigint,"
    " tl_amber_rules bigint, tl_red_rules bigint, tl_total_rules bigint,"
    " is_latest_snapshot string, overall_table_health string, table_id string, run_seq bigint"
)

REFRESH_METADATA = _struct(
    "dataset_id string, table_name string, refreshed_today_flag string, refreshed_at timestamp,"
    " row_count bigint"
)

TABLE_RUN_STATE = _struct("data_schema string, data_table string, table_processed_today string")

# Runs that finished: written last, after every output of the run.
RUN_LEDGER = _struct(
    "run_seq bigint, snapshot_date date, data_source string, data_schema string, data_table string"
)

# Runs that started: written first, so an unfinished run can be found and resumed.
RUN_INTENT = _struct(
    "run_seq bigint, snapshot_date date, data_schema string, data_table string, batch_seq bigint"
)

# Tables recorded as processed on a day.
PROCESSED = _struct("data_schema string, data_table string, processed_date date")

# One metric per rule and role, before grading.
METRIC = _struct("rule_id string, role string, value double, error_code string")

CONTROL_SCHEMAS = {
    "rule_definition": RULE_DEFINITION,
    "expression_rule": EXPRESSION_RULE,
    "rule_results": RULE_RESULTS,
    "execution_status": EXECUTION_STATUS,
    "element_health": ELEMENT_HEALTH,
    "table_health": TABLE_HEALTH,
    "refresh_metadata": REFRESH_METADATA,
    "table_run_state": TABLE_RUN_STATE,
}
