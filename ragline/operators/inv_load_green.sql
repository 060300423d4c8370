SELECT count(*) FILTER (WHERE table_load_health = 'Green' AND tl_green_rules <> tl_total_rules) AS violations FROM table_health
