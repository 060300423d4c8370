WITH pend AS (
  SELECT DISTINCT r.dataset_id AS data_schema, r.table_name AS data_table
  FROM refresh_metadata r
  WHERE r.refreshed_today_flag = 'Y' AND CAST(timezone('UTC', r.refreshed_at) AS DATE) = DATE '2024-03-31'
    AND EXISTS (SELECT 1 FROM table_run_state s
                WHERE s.data_schema = r.dataset_id AND s.data_table = r.table_name AND s.table_processed_today = 'N')
),
st AS (SELECT DISTINCT data_schema, data_table, table_processed_today FROM table_run_state)
SELECT DISTINCT st.data_schema, st.data_table,
  CASE WHEN p.data_schema IS NOT NULL THEN 'Y' ELSE st.table_processed_today END AS table_processed_today
FROM st LEFT JOIN pend p ON p.data_schema = st.data_schema AND p.data_table = st.data_table
