-- One row per delivered order row and item row, with category and state.
SELECT order_id, customer_id, order_item_id, product_id, product_category_name, customer_state,
       TRY_CAST(price AS DECIMAL(24, 6)) AS price
FROM shop_orders
LEFT JOIN order_items USING (load_date, order_id)
LEFT JOIN products USING (load_date, product_id)
LEFT JOIN customers USING (load_date, customer_id)
WHERE load_date = DATE '2025-05-22' AND order_status = 'delivered'
