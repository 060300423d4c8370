SELECT count(*) FILTER (WHERE overall_table_health = 'Amber' AND data_element_table_health <> 'Amber' AND table_load_health <> 'Amber') AS violations FROM table_health
