SELECT count(*) FILTER (WHERE table_load_health = 'Amber' AND (tl_red_rules > 0 OR tl_amber_rules = 0)) AS violations FROM table_health
