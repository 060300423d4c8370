WITH rows_ AS (SELECT order_id, count(*) AS rows, timezone('UTC', min(loaded_at)) AS first_loaded_at, timezone('UTC', max(loaded_at)) AS last_loaded_at
          FROM stg_orders GROUP BY order_id HAVING count(*) > 1),
versions AS (SELECT order_id, count(*) AS versions FROM (SELECT DISTINCT * FROM stg_orders) GROUP BY order_id)
SELECT r.order_id, r.rows, v.versions, r.first_loaded_at, r.last_loaded_at
FROM rows_ r JOIN versions v ON v.order_id IS NOT DISTINCT FROM r.order_id
