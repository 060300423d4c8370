SELECT count(*) FILTER (WHERE table_load_health IS NULL AND overall_table_health <> data_element_table_health) AS violations FROM table_health
