SELECT count(*) FILTER (WHERE table_load_health = 'Red' AND tl_red_rules = 0) AS violations FROM table_health
