-- Delivered goods and freight from each seller state to each customer state.
SELECT seller_state,
       customer_state,
       count(*) AS line_count,
       TRY_CAST(sum(TRY_CAST(price AS DECIMAL(24, 6))) AS DECIMAL(18, 2)) AS sales_total,
       TRY_CAST(sum(TRY_CAST(freight_value AS DECIMAL(24, 6))) AS DECIMAL(18, 2)) AS freight_total
FROM shop_orders
JOIN order_items USING (load_date, order_id)
LEFT JOIN sellers USING (load_date, seller_id)
LEFT JOIN customers USING (load_date, customer_id)
WHERE load_date = DATE '2025-05-22' AND order_status = 'delivered'
GROUP BY ALL
