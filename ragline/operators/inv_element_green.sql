SELECT count(*) FILTER (WHERE data_element_rag = 'Green' AND green_rules <> total_rules) AS violations FROM element_health
