WITH s AS (SELECT order_id, min(total_amount) FILTER (WHERE NOT isnan(total_amount)) AS stg_min_amount,
                  max(total_amount) FILTER (WHERE NOT isnan(total_amount)) AS stg_max_amount
           FROM stg_orders WHERE order_id IS NOT NULL GROUP BY order_id),
d AS (SELECT order_id, min(total_amount) FILTER (WHERE NOT isnan(total_amount)) AS dw_min_amount,
             max(total_amount) FILTER (WHERE NOT isnan(total_amount)) AS dw_max_amount
      FROM dw_orders WHERE order_id IS NOT NULL GROUP BY order_id),
agree AS (SELECT DISTINCT a.order_id FROM stg_orders a JOIN dw_orders b
          ON a.order_id = b.order_id AND a.total_amount = b.total_amount
          WHERE NOT isnan(a.total_amount) AND NOT isnan(b.total_amount))
SELECT s.order_id, stg_min_amount, stg_max_amount, dw_min_amount, dw_max_amount
FROM s JOIN d USING (order_id) WHERE order_id NOT IN (SELECT order_id FROM agree)
