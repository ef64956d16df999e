-- Revenue and items sold of delivered orders by customer state and product category.
SELECT customer_state AS sales_state,
       product_category_name AS sales_product_category,
       TRY_CAST(sum(TRY_CAST(price AS DECIMAL(24, 6))) AS DECIMAL(18, 2)) AS sales_total,
       count(price) AS sales_qty_items_sold
FROM shop_orders
LEFT JOIN order_items USING (load_date, order_id)
LEFT JOIN products USING (load_date, product_id)
LEFT JOIN customers USING (load_date, customer_id)
WHERE load_date = DATE '2025-05-22' AND order_status = 'delivered'
GROUP BY ALL
