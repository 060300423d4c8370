WITH
rf AS (SELECT trim(dataset_id, ' ' || chr(9) || chr(160)) AS s, trim(table_name, ' ' || chr(9) || chr(160)) AS t FROM refresh_metadata
       WHERE refreshed_today_flag = 'Y' AND CAST(timezone('UTC', refreshed_at) AS DATE) = DATE '2024-03-23'),
pr AS (SELECT trim(data_schema, ' ' || chr(9) || chr(160)) AS s, trim(data_table, ' ' || chr(9) || chr(160)) AS t FROM table_run_state WHERE table_processed_today = 'Y'),
l AS (SELECT DISTINCT concat_ws('.', s, t) AS k FROM rf),
r AS (SELECT DISTINCT concat_ws('.', s, t) AS k FROM pr)
SELECT 'refreshed_vs_processed' AS "check",
  (SELECT count(*) FROM l) AS left_count, (SELECT count(*) FROM r) AS right_count,
  (SELECT count(*) FROM l WHERE k NOT IN (SELECT k FROM r)) = 0 AND (SELECT count(*) FROM r WHERE k NOT IN (SELECT k FROM l)) = 0 AS is_match,
  coalesce((SELECT list(k ORDER BY k) FROM l WHERE k NOT IN (SELECT k FROM r)), []) AS left_only,
  coalesce((SELECT list(k ORDER BY k) FROM r WHERE k NOT IN (SELECT k FROM l)), []) AS right_only
