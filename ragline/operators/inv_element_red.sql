SELECT count(*) FILTER (WHERE data_element_rag = 'Red' AND red_rules = 0) AS violations FROM element_health
