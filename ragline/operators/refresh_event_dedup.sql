SELECT dataset_id, table_name, CAST(timezone('UTC', refreshed_at) AS DATE) AS refresh_date, timezone('UTC', min(refreshed_at)) AS first_refreshed_at,
  count(*) AS events, sum(row_count) AS total_row_count
FROM refresh_metadata WHERE refreshed_today_flag = 'Y' GROUP BY ALL
