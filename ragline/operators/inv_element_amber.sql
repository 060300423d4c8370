SELECT count(*) FILTER (WHERE data_element_rag = 'Amber' AND (red_rules > 0 OR amber_rules = 0)) AS violations FROM element_health
