SELECT count(*) FILTER (WHERE overall_table_health = 'Amber' AND (data_element_table_health = 'Red' OR table_load_health = 'Red')) AS violations FROM table_health
