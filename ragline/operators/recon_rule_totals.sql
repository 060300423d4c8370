WITH
lt AS (SELECT coalesce((SELECT sum(tl_total_rules) FROM (SELECT DISTINCT * FROM table_health WHERE snapshot_date = DATE '2024-03-23')), 0)
            + coalesce((SELECT sum(total_rules) FROM (SELECT DISTINCT * FROM element_health WHERE snapshot_date = DATE '2024-03-23')), 0) AS c),
rs AS (SELECT count(*) AS c FROM (SELECT DISTINCT * FROM rule_results WHERE snapshot_date = DATE '2024-03-23'))
SELECT 'rule_totals' AS "check", CAST((SELECT c FROM lt) AS BIGINT) AS left_count, (SELECT c FROM rs) AS right_count,
  (SELECT c FROM lt) = (SELECT c FROM rs) AS is_match
