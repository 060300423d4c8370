WITH s AS (SELECT order_id, count(*) AS n FROM stg_orders WHERE order_id IS NOT NULL GROUP BY order_id),
d AS (SELECT order_id, count(*) AS n FROM dw_orders WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT s.order_id, 'staged_only' AS side, s.n AS rows FROM s WHERE s.order_id NOT IN (SELECT order_id FROM d)
UNION ALL
SELECT d.order_id, 'warehouse_only', d.n FROM d WHERE d.order_id NOT IN (SELECT order_id FROM s)
