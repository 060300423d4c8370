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
)
SELECT rule_id, data_schema, data_table, data_column FROM norm WHERE status = 'Active'
