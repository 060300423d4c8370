SELECT column_name, rows, missing, (round_even(CAST(100.0 * missing / rows AS DOUBLE) * 100, 0) / 100) AS missing_pct FROM (
  SELECT 'order_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE order_id IS NULL) AS missing FROM stg_orders
UNION ALL
  SELECT 'customer_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE customer_id IS NULL) AS missing FROM stg_orders
UNION ALL
  SELECT 'order_status' AS column_name, count(*) AS rows, count(*) FILTER (WHERE order_status IS NULL OR trim(order_status, ' ' || chr(9) || chr(160)) = '') AS missing FROM stg_orders
UNION ALL
  SELECT 'total_amount' AS column_name, count(*) AS rows, count(*) FILTER (WHERE total_amount IS NULL OR isnan(total_amount)) AS missing FROM stg_orders
UNION ALL
  SELECT 'currency' AS column_name, count(*) AS rows, count(*) FILTER (WHERE currency IS NULL OR trim(currency, ' ' || chr(9) || chr(160)) = '') AS missing FROM stg_orders
UNION ALL
  SELECT 'order_ts' AS column_name, count(*) AS rows, count(*) FILTER (WHERE order_ts IS NULL) AS missing FROM stg_orders
UNION ALL
  SELECT 'ship_ts' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ship_ts IS NULL) AS missing FROM stg_orders
UNION ALL
  SELECT 'loaded_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE loaded_at IS NULL) AS missing FROM stg_orders
UNION ALL
  SELECT 'email' AS column_name, count(*) AS rows, count(*) FILTER (WHERE email IS NULL OR trim(email, ' ' || chr(9) || chr(160)) = '') AS missing FROM stg_orders
UNION ALL
  SELECT 'country_code' AS column_name, count(*) AS rows, count(*) FILTER (WHERE country_code IS NULL OR trim(country_code, ' ' || chr(9) || chr(160)) = '') AS missing FROM stg_orders
UNION ALL
  SELECT 'channel' AS column_name, count(*) AS rows, count(*) FILTER (WHERE channel IS NULL OR trim(channel, ' ' || chr(9) || chr(160)) = '') AS missing FROM stg_orders
UNION ALL
  SELECT 'notes' AS column_name, count(*) AS rows, count(*) FILTER (WHERE notes IS NULL OR trim(notes, ' ' || chr(9) || chr(160)) = '') AS missing FROM stg_orders
)
