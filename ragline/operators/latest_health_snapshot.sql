WITH e_m AS (SELECT data_source, data_schema, data_table, max(run_seq) AS mx FROM element_health GROUP BY ALL),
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
SELECT 'element' AS source, data_source, data_schema, data_table, data_column, run_seq, is_latest FROM e_f
UNION ALL
SELECT 'table' AS source, data_source, data_schema, data_table, CAST(NULL AS VARCHAR) AS data_column, run_seq, is_latest FROM t_f
