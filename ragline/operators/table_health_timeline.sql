WITH d AS (SELECT DISTINCT * FROM table_health),
picked AS (
  SELECT data_source, data_schema, data_table, snapshot_date,
    arg_max(struct_pack(o := overall_table_health, e := data_element_table_health, l := table_load_health),
            struct_pack(r := run_seq, s := coalesce(CASE overall_table_health WHEN 'Green' THEN 1 WHEN 'Amber' THEN 2 WHEN 'Red' THEN 3 END, 0),
                        o := overall_table_health, e := data_element_table_health, l := table_load_health)) AS p
  FROM d GROUP BY ALL
),
flat AS (SELECT data_source, data_schema, data_table, snapshot_date, p.o AS overall_table_health,
           p.e AS data_element_table_health, p.l AS table_load_health FROM picked)
SELECT *, CAST(snapshot_date - max(CASE WHEN overall_table_health = 'Green' THEN snapshot_date END)
  OVER (PARTITION BY data_source, data_schema, data_table ORDER BY snapshot_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS days_since_green
FROM flat
