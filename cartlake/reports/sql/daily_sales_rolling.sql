-- Delivered revenue per state and purchase day, with seven-day and running totals.
WITH totals AS (
    SELECT customer_state,
           try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')::DATE AS purchase_date,
           sum(TRY_CAST(price AS DECIMAL(24, 6))) AS revenue
    FROM shop_orders
    LEFT JOIN order_items USING (load_date, order_id)
    LEFT JOIN customers USING (load_date, customer_id)
    WHERE load_date = DATE '2025-05-22' AND order_status = 'delivered' AND purchase_date IS NOT NULL
    GROUP BY ALL
)
SELECT customer_state,
       purchase_date,
       TRY_CAST(revenue AS DECIMAL(18, 2)) AS day_total,
       TRY_CAST(sum(revenue) OVER (by_day RANGE INTERVAL 6 DAY PRECEDING) AS DECIMAL(18, 2))
           AS week_total,
       TRY_CAST(sum(revenue) OVER by_day AS DECIMAL(18, 2)) AS running_total
FROM totals
WINDOW by_day AS (PARTITION BY customer_state ORDER BY purchase_date)
