SELECT count(*) FILTER (WHERE result_rag = 'Amber' AND (rule_result < amber_threshold OR rule_result >= red_threshold)) AS violations FROM rule_results
