-- Distinct orders per purchase hour, over all loads.
SELECT date_trunc('hour', try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S'))
           AS hour_start,
       count(DISTINCT order_id) AS order_count
FROM shop_orders
WHERE order_id IS NOT NULL AND hour_start IS NOT NULL
GROUP BY hour_start
