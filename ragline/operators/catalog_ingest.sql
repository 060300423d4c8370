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
checked AS (
  SELECT n.*,
    CASE WHEN regexp_full_match(amber_threshold, '[+-]?[0-9]+') THEN try_cast(amber_threshold AS BIGINT) END AS amber,
    CASE WHEN regexp_full_match(red_threshold, '[+-]?[0-9]+') THEN try_cast(red_threshold AS BIGINT) END AS red,
    d.rows_with_id > 1 AS dup
  FROM norm n LEFT JOIN (SELECT rule_id, count(*) AS rows_with_id FROM norm GROUP BY rule_id) d ON d.rule_id = n.rule_id
),
valid AS (
  SELECT *,
    CASE
      WHEN dup THEN 'DUPLICATE_RULE_ID'
      WHEN amber IS NULL OR red IS NULL THEN 'THRESHOLD_INVALID'
      WHEN amber > red THEN 'THRESHOLD_ORDER'
      WHEN rule_behavior = 'Variance' AND process_days IS NULL THEN 'PROCESS_DAYS_MISSING'
      WHEN (coalesce(rule_behavior NOT IN ('Standard', 'Variance'), true)
            OR (rule_behavior = 'Standard' AND NOT (lower(threshold_type) = 'count')))
           AND denominator_sql IS NULL THEN 'DENOMINATOR_SQL_MISSING'
      WHEN coalesce(rule_behavior <> 'Variance', true) AND threshold_type IS NULL THEN 'THRESHOLD_TYPE_MISSING'
    END AS error_code
  FROM checked
)
SELECT rule_id, data_schema, data_table, data_column, rule_behavior, threshold_type, amber, red,
  CASE WHEN status = 'Active' THEN 'Y' ELSE 'N' END AS is_active, error_code
FROM valid
