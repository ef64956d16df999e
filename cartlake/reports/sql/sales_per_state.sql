-- Item revenue of delivered orders by customer state.
SELECT customer_state AS sales_customer_state,
       TRY_CAST(sum(TRY_CAST(price AS DECIMAL(24, 6))) AS DECIMAL(18, 2)) AS sales_total
FROM shop_orders
LEFT JOIN order_items USING (load_date, order_id)
LEFT JOIN customers USING (load_date, customer_id)
WHERE load_date = DATE '2025-05-22' AND order_status = 'delivered'
GROUP BY ALL
