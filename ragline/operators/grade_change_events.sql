WITH o AS (
  SELECT rule_id, execution_id, snapshot_date, result_rag,
    lag(result_rag) OVER w AS previous_rag, row_number() OVER w AS pos
  FROM (SELECT DISTINCT * FROM rule_results)
  WINDOW w AS (PARTITION BY rule_id ORDER BY snapshot_date, run_seq, execution_start, execution_id)
)
SELECT rule_id, execution_id, snapshot_date, previous_rag, result_rag FROM o
WHERE pos > 1 AND previous_rag IS DISTINCT FROM result_rag
