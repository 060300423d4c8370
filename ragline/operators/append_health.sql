SELECT data_source, data_schema, data_table, snapshot_date, overall_table_health, run_seq FROM table_health
