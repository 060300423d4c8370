WITH
ok AS (SELECT count(*) AS c FROM (SELECT DISTINCT * FROM execution_status WHERE snapshot_date = DATE '2024-03-23') WHERE is_successful = 'Y'),
rs AS (SELECT count(*) AS c FROM (SELECT DISTINCT * FROM rule_results WHERE snapshot_date = DATE '2024-03-23'))
SELECT 'success_vs_results' AS "check", (SELECT c FROM ok) AS left_count, (SELECT c FROM rs) AS right_count,
  (SELECT c FROM ok) = (SELECT c FROM rs) AS is_match
