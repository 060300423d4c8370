WITH r AS (SELECT execution_id, min(rule_id) AS rr FROM rule_results GROUP BY execution_id),
s AS (SELECT execution_id, min(rule_id) AS sr, bool_or(is_successful = 'Y') AS any_ok FROM execution_status GROUP BY execution_id),
j AS (SELECT coalesce(r.execution_id, s.execution_id) AS execution_id, r.execution_id IS NOT NULL AS has_r,
        s.execution_id IS NOT NULL AS has_s, coalesce(s.any_ok, false) AS any_ok, least(r.rr, s.sr) AS rule_id
      FROM r FULL OUTER JOIN s ON r.execution_id = s.execution_id)
SELECT execution_id,
  CASE WHEN has_r AND NOT has_s THEN 'result_without_status'
       WHEN has_s AND any_ok AND NOT has_r THEN 'success_without_result'
       WHEN has_r AND has_s AND NOT any_ok THEN 'failed_with_result' END AS kind,
  rule_id
FROM j WHERE kind IS NOT NULL
