WITH norm AS (
  SELECT trim(rule_id, ' ' || chr(9) || chr(160)) AS rule_id,
    trim(data_schema, ' ' || chr(9) || chr(160)) AS data_schema,
    trim(data_table, ' ' || chr(9) || chr(160)) AS data_table
  FROM rule_definition
),
refreshed AS (
  SELECT trim(dataset_id, ' ' || chr(9) || chr(160)) AS data_schema, trim(table_name, ' ' || chr(9) || chr(160)) AS data_table,
    max(CAST(timezone('UTC', refreshed_at) AS DATE)) AS last_refresh_date,
    count(DISTINCT CAST(timezone('UTC', refreshed_at) AS DATE)) AS refresh_days
  FROM refresh_metadata WHERE refreshed_today_flag = 'Y' GROUP BY ALL
),
checked AS (
  SELECT n.data_schema, n.data_table, max(s.snapshot_date) AS last_checked_date
  FROM execution_status s JOIN norm n ON n.rule_id = trim(s.rule_id, ' ' || chr(9) || chr(160))
  GROUP BY ALL
)
SELECT r.data_schema, r.data_table, r.last_refresh_date, r.refresh_days, c.last_checked_date,
  CAST(r.last_refresh_date - c.last_checked_date AS INTEGER) AS days_behind
FROM refreshed r LEFT JOIN checked c USING (data_schema, data_table)
