WITH s AS (SELECT *, trim(rule_id, ' ' || chr(9) || chr(160)) AS rid, is_successful IS DISTINCT FROM 'Y' AS failed
           FROM (SELECT DISTINCT * FROM execution_status))
SELECT rid AS rule_id, count(*) AS attempts, count(*) FILTER (WHERE failed) AS failures,
  min(snapshot_date) FILTER (WHERE failed) AS first_failure_date,
  max(snapshot_date) FILTER (WHERE failed) AS last_failure_date,
  coalesce(max(run_seq) FILTER (WHERE failed) = max(run_seq), false) AS newest_failed
FROM s GROUP BY rid
