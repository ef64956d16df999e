-- The gap between all item revenue and what the state report publishes.
WITH known_orders AS (
    SELECT load_date, order_id, count(*) FILTER (order_status = 'delivered') AS times_reported
    FROM shop_orders
    LEFT JOIN customers USING (load_date, customer_id)
    GROUP BY ALL
), items AS (
    SELECT load_date, TRY_CAST(price AS DECIMAL(24, 6)) AS amount, times_reported
    FROM order_items
    LEFT JOIN known_orders USING (load_date, order_id)
)
SELECT load_date,
       coalesce(sum(amount), 0) AS item_total,
       coalesce(sum(amount) FILTER (times_reported IS NULL), 0) AS orphan_total,
       coalesce(sum(amount) FILTER (times_reported = 0), 0) AS undelivered_total,
       coalesce(sum(amount) FILTER (times_reported > 0), 0) AS delivered_total,
       coalesce(sum(amount * times_reported), 0) AS reported_total,
       reported_total - delivered_total AS inflation
FROM items
GROUP BY load_date
