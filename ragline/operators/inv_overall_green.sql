SELECT count(*) FILTER (WHERE table_load_health IS NOT NULL AND overall_table_health = 'Green' AND (data_element_table_health <> 'Green' OR table_load_health <> 'Green')) AS violations FROM table_health
