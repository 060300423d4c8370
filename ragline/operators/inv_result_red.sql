SELECT count(*) FILTER (WHERE result_rag = 'Red' AND rule_result < red_threshold) AS violations FROM rule_results
