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
