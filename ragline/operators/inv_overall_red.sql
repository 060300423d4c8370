SELECT count(*) FILTER (WHERE overall_table_health = 'Red' AND data_element_table_health <> 'Red' AND table_load_health <> 'Red') AS violations FROM table_health
