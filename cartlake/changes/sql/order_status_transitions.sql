-- Orders of two consecutive loads by their status in each.
WITH statuses AS (
    SELECT load_date, order_id, min(order_status) AS status FROM shop_orders GROUP BY ALL
), steps AS (
    SELECT load_date AS from_load, lead(load_date) OVER (ORDER BY load_date) AS to_load
    FROM shop_orders
    GROUP BY load_date
)
SELECT from_load, to_load, a.status AS from_status, b.status AS to_status, count(*) AS order_count
FROM steps
JOIN statuses AS a ON a.load_date = from_load
JOIN statuses AS b ON b.load_date = to_load AND b.order_id = a.order_id
GROUP BY ALL
