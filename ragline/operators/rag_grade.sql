SELECT execution_id, rule_result, amber_threshold, red_threshold,
  CASE WHEN rule_result IS NULL THEN 'Green' WHEN rule_result >= red_threshold THEN 'Red'
       WHEN rule_result >= amber_threshold THEN 'Amber' ELSE 'Green' END AS grade
FROM rule_results
