-- Revenue and items sold of delivered orders by load and state.
SELECT load_date,
       customer_state AS sales_customer_state,
       TRY_CAST(sum(TRY_CAST(price AS DECIMAL(24, 6))) AS DECIMAL(18, 2)) AS sales_total,
       count(price) AS sales_qty_items_sold
FROM order_items
JOIN shop_orders USING (load_date, order_id)
LEFT JOIN customers USING (load_date, customer_id)
WHERE order_status = 'delivered'
GROUP BY ALL
