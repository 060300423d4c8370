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
  SELECT r.*, u.data_source, u.data_schema, u.data_table, u.data_column, u.catalog_id AS pde_id
  FROM res r JOIN uniq u ON u.rule_id = trim(r.rule_id, ' ' || chr(9) || chr(160))
  WHERE u.data_column IS NOT NULL
),
expected AS (
  SELECT run_seq, pde_id, data_source, data_schema, data_table, data_column,
    count(*) FILTER (WHERE result_rag = 'Green') AS green_rules,
    count(*) FILTER (WHERE result_rag = 'Amber') AS amber_rules,
    count(*) FILTER (WHERE result_rag = 'Red') AS red_rules,
    count(*) AS total_rules
  FROM keyed GROUP BY ALL
),
e2 AS (SELECT *, CASE WHEN red_rules > 0 THEN 'Red' WHEN amber_rules > 0 THEN 'Amber' ELSE 'Green' END AS expected_rag FROM expected),
cmp AS (
  SELECT e2.*, s.run_seq IS NOT NULL AS found,
    coalesce(s.green_rules = e2.green_rules AND s.amber_rules = e2.amber_rules AND s.red_rules = e2.red_rules
             AND s.total_rules = e2.total_rules AND s.data_element_rag = e2.expected_rag, false) AS same
  FROM e2 LEFT JOIN element_health s
    ON s.run_seq IS NOT DISTINCT FROM e2.run_seq AND s.pde_id IS NOT DISTINCT FROM e2.pde_id
   AND s.data_source IS NOT DISTINCT FROM e2.data_source AND s.data_schema IS NOT DISTINCT FROM e2.data_schema
   AND s.data_table IS NOT DISTINCT FROM e2.data_table AND s.data_column IS NOT DISTINCT FROM e2.data_column
)
SELECT run_seq, pde_id, data_source, data_schema, data_table, data_column, expected_rag, total_rules AS expected_total,
  CASE WHEN NOT bool_or(found) THEN 'missing' WHEN bool_or(same) THEN 'match' ELSE 'differs' END AS stored
FROM cmp GROUP BY run_seq, pde_id, data_source, data_schema, data_table, data_column, expected_rag, total_rules
