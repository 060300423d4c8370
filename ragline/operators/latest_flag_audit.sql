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
uniq AS (
  SELECT * FROM norm WHERE rule_id IN (SELECT rule_id FROM norm GROUP BY rule_id HAVING count(*) = 1)
),
r_k AS (
  SELECT t.*, trim(t.rule_id, ' ' || chr(9) || chr(160)) AS rid, u.rule_id AS k_rule, u.data_schema AS k_schema, u.data_table AS k_table
  FROM rule_results t LEFT JOIN uniq u ON u.rule_id = trim(t.rule_id, ' ' || chr(9) || chr(160))
),
r_m AS (
  SELECT u.data_schema AS k_schema, u.data_table AS k_table, max(run_seq) AS mx
  FROM execution_status t JOIN uniq u ON u.rule_id = trim(t.rule_id, ' ' || chr(9) || chr(160)) GROUP BY ALL
),
r_f AS (
  SELECT k.*, CASE WHEN k.k_rule IS NOT NULL AND k.run_seq = m.mx THEN 'Y' ELSE 'N' END AS is_latest
  FROM r_k k LEFT JOIN r_m m ON m.k_schema IS NOT DISTINCT FROM k.k_schema AND m.k_table IS NOT DISTINCT FROM k.k_table
),
s_k AS (
  SELECT t.*, trim(t.rule_id, ' ' || chr(9) || chr(160)) AS rid, u.rule_id AS k_rule, u.data_schema AS k_schema, u.data_table AS k_table
  FROM execution_status t LEFT JOIN uniq u ON u.rule_id = trim(t.rule_id, ' ' || chr(9) || chr(160))
),
s_m AS (SELECT k_schema, k_table, max(run_seq) AS mx FROM s_k WHERE k_rule IS NOT NULL GROUP BY ALL),
s_f AS (
  SELECT k.*, CASE WHEN k.k_rule IS NOT NULL AND k.run_seq = m.mx THEN 'Y' ELSE 'N' END AS is_latest
  FROM s_k k LEFT JOIN s_m m ON m.k_schema IS NOT DISTINCT FROM k.k_schema AND m.k_table IS NOT DISTINCT FROM k.k_table
),
e_m AS (SELECT data_source, data_schema, data_table, max(run_seq) AS mx FROM element_health GROUP BY ALL),
e_f AS (
  SELECT t.*, CASE WHEN t.run_seq = m.mx THEN 'Y' ELSE 'N' END AS is_latest
  FROM element_health t LEFT JOIN e_m m
    ON m.data_source = t.data_source AND m.data_schema = t.data_schema AND m.data_table = t.data_table
),
t_m AS (SELECT data_source, data_schema, data_table, max(run_seq) AS mx FROM table_health GROUP BY ALL),
t_f AS (
  SELECT t.*, CASE WHEN t.run_seq = m.mx THEN 'Y' ELSE 'N' END AS is_latest
  FROM table_health t LEFT JOIN t_m m
    ON m.data_source = t.data_source AND m.data_schema = t.data_schema AND m.data_table = t.data_table
)
SELECT 'rule_results' AS output_table, count(*) AS rows,
  count(*) FILTER (WHERE is_latest_snapshot_flag IS NULL OR is_latest_snapshot_flag <> is_latest) AS wrong_flags FROM r_f
UNION ALL
SELECT 'execution_status', count(*), count(*) FILTER (WHERE is_latest_snapshot_flag IS NULL OR is_latest_snapshot_flag <> is_latest) FROM s_f
UNION ALL
SELECT 'element_health', count(*), count(*) FILTER (WHERE is_latest_snapshot IS NULL OR is_latest_snapshot <> is_latest) FROM e_f
UNION ALL
SELECT 'table_health', count(*), count(*) FILTER (WHERE is_latest_snapshot IS NULL OR is_latest_snapshot <> is_latest) FROM t_f
