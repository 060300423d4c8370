SELECT * FROM (
  SELECT 'inv_result_green' AS invariant, count(*) FILTER (WHERE result_rag = 'Green' AND (rule_result >= amber_threshold OR rule_result >= red_threshold)) AS violations FROM rule_results
UNION ALL
  SELECT 'inv_result_amber' AS invariant, count(*) FILTER (WHERE result_rag = 'Amber' AND (rule_result < amber_threshold OR rule_result >= red_threshold)) AS violations FROM rule_results
UNION ALL
  SELECT 'inv_result_red' AS invariant, count(*) FILTER (WHERE result_rag = 'Red' AND rule_result < red_threshold) AS violations FROM rule_results
UNION ALL
  SELECT 'inv_element_green' AS invariant, count(*) FILTER (WHERE data_element_rag = 'Green' AND green_rules <> total_rules) AS violations FROM element_health
UNION ALL
  SELECT 'inv_element_amber' AS invariant, count(*) FILTER (WHERE data_element_rag = 'Amber' AND (red_rules > 0 OR amber_rules = 0)) AS violations FROM element_health
UNION ALL
  SELECT 'inv_element_red' AS invariant, count(*) FILTER (WHERE data_element_rag = 'Red' AND red_rules = 0) AS violations FROM element_health
UNION ALL
  SELECT 'inv_table_no_load' AS invariant, count(*) FILTER (WHERE table_load_health IS NULL AND overall_table_health <> data_element_table_health) AS violations FROM table_health
UNION ALL
  SELECT 'inv_load_green' AS invariant, count(*) FILTER (WHERE table_load_health = 'Green' AND tl_green_rules <> tl_total_rules) AS violations FROM table_health
UNION ALL
  SELECT 'inv_load_amber' AS invariant, count(*) FILTER (WHERE table_load_health = 'Amber' AND (tl_red_rules > 0 OR tl_amber_rules = 0)) AS violations FROM table_health
UNION ALL
  SELECT 'inv_load_red' AS invariant, count(*) FILTER (WHERE table_load_health = 'Red' AND tl_red_rules = 0) AS violations FROM table_health
UNION ALL
  SELECT 'inv_overall_green' AS invariant, count(*) FILTER (WHERE table_load_health IS NOT NULL AND overall_table_health = 'Green' AND (data_element_table_health <> 'Green' OR table_load_health <> 'Green')) AS violations FROM table_health
UNION ALL
  SELECT 'inv_overall_amber_source' AS invariant, count(*) FILTER (WHERE overall_table_health = 'Amber' AND data_element_table_health <> 'Amber' AND table_load_health <> 'Amber') AS violations FROM table_health
UNION ALL
  SELECT 'inv_overall_amber_no_red' AS invariant, count(*) FILTER (WHERE overall_table_health = 'Amber' AND (data_element_table_health = 'Red' OR table_load_health = 'Red')) AS violations FROM table_health
UNION ALL
  SELECT 'inv_overall_red' AS invariant, count(*) FILTER (WHERE overall_table_health = 'Red' AND data_element_table_health <> 'Red' AND table_load_health <> 'Red') AS violations FROM table_health
) WHERE violations > 0
