-- Each order's newest status, and whether a delivery was taken back.
WITH per_load AS (
    SELECT order_id,
           load_date,
           min(order_status) AS order_status,
           count(*) FILTER (order_status = 'delivered') > 0 AS is_delivered
    FROM shop_orders
    WHERE order_id IS NOT NULL
    GROUP BY order_id, load_date
)
SELECT order_id,
       order_status,
       load_date AS last_load_date,
       min(load_date) FILTER (is_delivered) OVER by_order AS first_delivered_load,
       first_delivered_load IS NOT NULL AND NOT is_delivered AS reversed
FROM per_load
WINDOW by_order AS (PARTITION BY order_id)
QUALIFY load_date = max(load_date) OVER by_order
