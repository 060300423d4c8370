SELECT "check", left_count, right_count, is_match FROM (
WITH
rf AS (SELECT trim(dataset_id, ' ' || chr(9) || chr(160)) AS s, trim(table_name, ' ' || chr(9) || chr(160)) AS t FROM refresh_metadata
       WHERE refreshed_today_flag = 'Y' AND CAST(timezone('UTC', refreshed_at) AS DATE) = DATE '2024-03-23'),
pr AS (SELECT trim(data_schema, ' ' || chr(9) || chr(160)) AS s, trim(data_table, ' ' || chr(9) || chr(160)) AS t FROM table_run_state WHERE table_processed_today = 'Y'),
l AS (SELECT DISTINCT concat_ws('.', s, t) AS k FROM rf),
r AS (SELECT DISTINCT concat_ws('.', s, t) AS k FROM pr)
SELECT 'refreshed_vs_processed' AS "check",
  (SELECT count(*) FROM l) AS left_count, (SELECT count(*) FROM r) AS right_count,
  (SELECT count(*) FROM l WHERE k NOT IN (SELECT k FROM r)) = 0 AND (SELECT count(*) FROM r WHERE k NOT IN (SELECT k FROM l)) = 0 AS is_match,
  coalesce((SELECT list(k ORDER BY k) FROM l WHERE k NOT IN (SELECT k FROM r)), []) AS left_only,
  coalesce((SELECT list(k ORDER BY k) FROM r WHERE k NOT IN (SELECT k FROM l)), []) AS right_only
)
UNION ALL
SELECT "check", left_count, right_count, is_match FROM (
WITH norm AS (
  SELECT
    trim(rule_id, ' ' || chr(9) || chr(160)) AS rule_id,
    trim(status, ' ' || chr(9) || chr(160)) AS status,
    trim(data_source, ' ' || chr(9) || chr(160)) AS data_source,
    trim(data_schema, ' ' || chr(9) || chr(160)) AS data_schema,
    trim(data_table, ' ' || chr(9) || chr(160)) AS data_table,
    trim(data_column, ' ' || chr(9) || chr(160)) AS data_column,
    trim(cde_flag, ' ' || chr(9) || chr(160)) AS cde_flag,
    trim(catalog_id, ' ' || chr(9) || chr(160)) AS catalog_id,
    trim(rule_description, ' ' || chr(9) || chr(160)) AS rule_description,
    trim(dq_dimension, ' ' || chr(9) || chr(160)) AS dq_dimension,
    trim(rule_behavior, ' ' || chr(9) || chr(160)) AS rule_behavior,
    trim(rule_type, ' ' || chr(9) || chr(160)) AS rule_type,
    trim(rule_priority, ' ' || chr(9) || chr(160)) AS rule_priority,
    trim(threshold_type, ' ' || chr(9) || chr(160)) AS threshold_type,
    trim(amber_threshold, ' ' || chr(9) || chr(160)) AS amber_threshold,
    trim(red_threshold, ' ' || chr(9) || chr(160)) AS red_threshold,
    trim(variance_type, ' ' || chr(9) || chr(160)) AS variance_type,
    trim(cde_id, ' ' || chr(9) || chr(160)) AS cde_id,
    numerator_sql,
    denominator_sql,
    process_days,
    catalog_row
  FROM (SELECT *, row_number() OVER () AS catalog_row FROM rule_definition)
),
day AS (SELECT DISTINCT * FROM execution_status WHERE snapshot_date = DATE '2024-03-23'),
ids AS (SELECT DISTINCT trim(rule_id, ' ' || chr(9) || chr(160)) AS rid FROM day),
tabs AS (SELECT DISTINCT n.data_schema, n.data_table FROM ids JOIN norm n ON n.rule_id = ids.rid),
defined AS (SELECT count(DISTINCT n.rule_id) AS c FROM norm n JOIN tabs USING (data_schema, data_table) WHERE n.status = 'Active')
SELECT 'defined_vs_executed' AS "check", (SELECT c FROM defined) AS left_count, (SELECT count(*) FROM ids) AS right_count,
  (SELECT c FROM defined) = (SELECT count(*) FROM ids) AS is_match
)
UNION ALL
SELECT "check", left_count, right_count, is_match FROM (
WITH
ok AS (SELECT count(*) AS c FROM (SELECT DISTINCT * FROM execution_status WHERE snapshot_date = DATE '2024-03-23') WHERE is_successful = 'Y'),
rs AS (SELECT count(*) AS c FROM (SELECT DISTINCT * FROM rule_results WHERE snapshot_date = DATE '2024-03-23'))
SELECT 'success_vs_results' AS "check", (SELECT c FROM ok) AS left_count, (SELECT c FROM rs) AS right_count,
  (SELECT c FROM ok) = (SELECT c FROM rs) AS is_match
)
UNION ALL
SELECT "check", left_count, right_count, is_match FROM (
WITH norm AS (
  SELECT
    trim(rule_id, ' ' || chr(9) || chr(160)) AS rule_id,
    trim(status, ' ' || chr(9) || chr(160)) AS status,
    trim(data_source, ' ' || chr(9) || chr(160)) AS data_source,
    trim(data_schema, ' ' || chr(9) || chr(160)) AS data_schema,
    trim(data_table, ' ' || chr(9) || chr(160)) AS data_table,
    trim(data_column, ' ' || chr(9) || chr(160)) AS data_column,
    trim(cde_flag, ' ' || chr(9) || chr(160)) AS cde_flag,
    trim(catalog_id, ' ' || chr(9) || chr(160)) AS catalog_id,
    trim(rule_description, ' ' || chr(9) || chr(160)) AS rule_description,
    trim(dq_dimension, ' ' || chr(9) || chr(160)) AS dq_dimension,
    trim(rule_behavior, ' ' || chr(9) || chr(160)) AS rule_behavior,
    trim(rule_type, ' ' || chr(9) || chr(160)) AS rule_type,
    trim(rule_priority, ' ' || chr(9) || chr(160)) AS rule_priority,
    trim(threshold_type, ' ' || chr(9) || chr(160)) AS threshold_type,
    trim(amber_threshold, ' ' || chr(9) || chr(160)) AS amber_threshold,
    trim(red_threshold, ' ' || chr(9) || chr(160)) AS red_threshold,
    trim(variance_type, ' ' || chr(9) || chr(160)) AS variance_type,
    trim(cde_id, ' ' || chr(9) || chr(160)) AS cde_id,
    numerator_sql,
    denominator_sql,
    process_days,
    catalog_row
  FROM (SELECT *, row_number() OVER () AS catalog_row FROM rule_definition)
),
att AS (SELECT DISTINCT trim(rule_id, ' ' || chr(9) || chr(160)) AS rid FROM execution_status WHERE snapshot_date = DATE '2024-03-23'),
eh AS (SELECT trim(data_schema, ' ' || chr(9) || chr(160)) AS s, trim(data_table, ' ' || chr(9) || chr(160)) AS t, trim(data_column, ' ' || chr(9) || chr(160)) AS c
       FROM (SELECT DISTINCT * FROM element_health WHERE snapshot_date = DATE '2024-03-23')),
rc AS (SELECT data_schema AS s, data_table AS t, data_column AS c FROM norm
       WHERE status = 'Active' AND data_column IS NOT NULL AND rule_id IN (SELECT rid FROM att)),
l AS (SELECT DISTINCT concat_ws('.', s, t, c) AS k FROM eh),
r AS (SELECT DISTINCT concat_ws('.', s, t, c) AS k FROM rc)
SELECT 'element_coverage' AS "check",
  (SELECT count(*) FROM l) AS left_count, (SELECT count(*) FROM r) AS right_count,
  (SELECT count(*) FROM l WHERE k NOT IN (SELECT k FROM r)) = 0 AND (SELECT count(*) FROM r WHERE k NOT IN (SELECT k FROM l)) = 0 AS is_match,
  coalesce((SELECT list(k ORDER BY k) FROM l WHERE k NOT IN (SELECT k FROM r)), []) AS left_only,
  coalesce((SELECT list(k ORDER BY k) FROM r WHERE k NOT IN (SELECT k FROM l)), []) AS right_only
)
UNION ALL
SELECT "check", left_count, right_count, is_match FROM (
WITH norm AS (
  SELECT
    trim(rule_id, ' ' || chr(9) || chr(160)) AS rule_id,
    trim(status, ' ' || chr(9) || chr(160)) AS status,
    trim(data_source, ' ' || chr(9) || chr(160)) AS data_source,
    trim(data_schema, ' ' || chr(9) || chr(160)) AS data_schema,
    trim(data_table, ' ' || chr(9) || chr(160)) AS data_table,
    trim(data_column, ' ' || chr(9) || chr(160)) AS data_column,
    trim(cde_flag, ' ' || chr(9) || chr(160)) AS cde_flag,
    trim(catalog_id, ' ' || chr(9) || chr(160)) AS catalog_id,
    trim(rule_description, ' ' || chr(9) || chr(160)) AS rule_description,
    trim(dq_dimension, ' ' || chr(9) || chr(160)) AS dq_dimension,
    trim(rule_behavior, ' ' || chr(9) || chr(160)) AS rule_behavior,
    trim(rule_type, ' ' || chr(9) || chr(160)) AS rule_type,
    trim(rule_priority, ' ' || chr(9) || chr(160)) AS rule_priority,
    trim(threshold_type, ' ' || chr(9) || chr(160)) AS threshold_type,
    trim(amber_threshold, ' ' || chr(9) || chr(160)) AS amber_threshold,
    trim(red_threshold, ' ' || chr(9) || chr(160)) AS red_threshold,
    trim(variance_type, ' ' || chr(9) || chr(160)) AS variance_type,
    trim(cde_id, ' ' || chr(9) || chr(160)) AS cde_id,
    numerator_sql,
    denominator_sql,
    process_days,
    catalog_row
  FROM (SELECT *, row_number() OVER () AS catalog_row FROM rule_definition)
),
att AS (SELECT DISTINCT trim(rule_id, ' ' || chr(9) || chr(160)) AS rid FROM execution_status WHERE snapshot_date = DATE '2024-03-23'),
th AS (SELECT trim(data_schema, ' ' || chr(9) || chr(160)) AS s, trim(data_table, ' ' || chr(9) || chr(160)) AS t
       FROM (SELECT DISTINCT * FROM table_health WHERE snapshot_date = DATE '2024-03-23')),
rt AS (SELECT data_schema AS s, data_table AS t FROM norm
       WHERE status = 'Active' AND data_column IS NULL AND rule_id IN (SELECT rid FROM att)),
l AS (SELECT DISTINCT concat_ws('.', s, t) AS k FROM th),
r AS (SELECT DISTINCT concat_ws('.', s, t) AS k FROM rt)
SELECT 'table_coverage' AS "check",
  (SELECT count(*) FROM l) AS left_count, (SELECT count(*) FROM r) AS right_count,
  (SELECT count(*) FROM l WHERE k NOT IN (SELECT k FROM r)) = 0 AND (SELECT count(*) FROM r WHERE k NOT IN (SELECT k FROM l)) = 0 AS is_match,
  coalesce((SELECT list(k ORDER BY k) FROM l WHERE k NOT IN (SELECT k FROM r)), []) AS left_only,
  coalesce((SELECT list(k ORDER BY k) FROM r WHERE k NOT IN (SELECT k FROM l)), []) AS right_only
)
UNION ALL
SELECT "check", left_count, right_count, is_match FROM (
WITH
lt AS (SELECT coalesce((SELECT sum(tl_total_rules) FROM (SELECT DISTINCT * FROM table_health WHERE snapshot_date = DATE '2024-03-23')), 0)
            + coalesce((SELECT sum(total_rules) FROM (SELECT DISTINCT * FROM element_health WHERE snapshot_date = DATE '2024-03-23')), 0) AS c),
rs AS (SELECT count(*) AS c FROM (SELECT DISTINCT * FROM rule_results WHERE snapshot_date = DATE '2024-03-23'))
SELECT 'rule_totals' AS "check", CAST((SELECT c FROM lt) AS BIGINT) AS left_count, (SELECT c FROM rs) AS right_count,
  (SELECT c FROM lt) = (SELECT c FROM rs) AS is_match
)
