SELECT rule_id, execution_id, snapshot_date, rule_result, result_rag, run_seq FROM rule_results
