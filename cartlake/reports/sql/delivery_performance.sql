-- Delivery times and broken promises by state and purchase month.
WITH deliveries AS (
    SELECT customer_state,
           try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS bought,
           try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') AS arrived,
           try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') AS promised,
           date_diff('second', bought, arrived) AS took
    FROM shop_orders
    LEFT JOIN customers USING (load_date, customer_id)
    WHERE load_date = DATE '2025-05-22' AND order_status = 'delivered' AND took >= 0
)
SELECT customer_state,
       date_trunc('month', bought)::DATE AS purchase_month,
       count(*) AS delivery_count,
       sum(took)::DOUBLE / count(*) / 86400 AS mean_days,
       quantile_disc(took, 0.5) / 86400 AS median_days,
       quantile_disc(took, 0.9) / 86400 AS p90_days,
       count(*) FILTER (arrived::DATE > promised::DATE) AS late_count
FROM deliveries
GROUP BY ALL
