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
res AS (SELECT DISTINCT * FROM rule_results),
keyed AS (
  SELECT r.*, u.data_source, u.data_schema, u.data_table, u.data_column, u.catalog_id AS pde_id, u.cde_flag AS rule_cde_flag
  FROM res r JOIN uniq u ON u.rule_id = trim(r.rule_id, ' ' || chr(9) || chr(160))
),
newest AS (SELECT data_source, data_schema, data_table, max(run_seq) AS run_seq FROM keyed GROUP BY ALL),
latest AS (SELECT k.* FROM keyed k JOIN newest m
    ON k.run_seq = m.run_seq AND k.data_source IS NOT DISTINCT FROM m.data_source AND k.data_schema IS NOT DISTINCT FROM m.data_schema AND k.data_table IS NOT DISTINCT FROM m.data_table)
SELECT data_schema, data_table, count(DISTINCT trim(rule_id, ' ' || chr(9) || chr(160))) AS critical_rules,
  count(*) FILTER (WHERE result_rag = 'Red') AS red,
  count(*) FILTER (WHERE result_rag = 'Amber') AS amber,
  count(*) FILTER (WHERE result_rag = 'Green') AS green,
  CASE WHEN count(*) FILTER (WHERE result_rag = 'Red') > 0 THEN 'Red' WHEN count(*) FILTER (WHERE result_rag = 'Amber') > 0 THEN 'Amber' ELSE 'Green' END AS worst_rag
FROM latest WHERE lower(rule_cde_flag) = 'y'
GROUP BY data_schema, data_table
