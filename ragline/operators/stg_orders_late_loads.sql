SELECT CAST(timezone('UTC', order_ts) AS DATE) AS order_date, count(*) AS rows,
  count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(order_ts) > 48 * 3600000000) AS late_rows,
  max((epoch_us(loaded_at) - epoch_us(order_ts)) / 3600000000.0) AS max_delay_hours
FROM stg_orders WHERE order_ts IS NOT NULL GROUP BY ALL
