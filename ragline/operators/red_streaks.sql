WITH r AS (SELECT DISTINCT * FROM rule_results),
o AS (
  SELECT trim(rule_id, ' ' || chr(9) || chr(160)) AS rid, result_rag,
    row_number() OVER (PARTITION BY trim(rule_id, ' ' || chr(9) || chr(160))
                       ORDER BY snapshot_date, run_seq, execution_start, execution_id) AS pos
  FROM r
),
red AS (
  SELECT rid, pos, pos - row_number() OVER (PARTITION BY rid ORDER BY pos) AS island
  FROM o WHERE result_rag = 'Red'
),
isl AS (SELECT rid, island, count(*) AS len, max(pos) AS end_pos FROM red GROUP BY ALL),
tot AS (
  SELECT rid, count(*) AS results, count(*) FILTER (WHERE result_rag = 'Red') AS red_results, max(pos) AS last_pos
  FROM o GROUP BY rid
)
SELECT tot.rid AS rule_id, results, red_results,
  coalesce(max(isl.len), 0) AS longest_red_streak,
  coalesce(max(isl.len) FILTER (WHERE isl.end_pos = tot.last_pos), 0) AS current_red_streak
FROM tot LEFT JOIN isl USING (rid)
GROUP BY tot.rid, results, red_results
