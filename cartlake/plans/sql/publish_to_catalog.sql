-- What a table of state reports shows after an overwrite, another overwrite and an append.
WITH shown (publish_no, load_date) AS (
    VALUES (1, DATE '2025-05-22'), (2, DATE '2025-05-21'),
           (3, DATE '2025-05-21'), (3, DATE '2025-05-23')
)
SELECT publish_no,
       customer_state AS sales_customer_state,
       TRY_CAST(sum(TRY_CAST(price AS DECIMAL(24, 6))) AS DECIMAL(18, 2)) AS sales_total
FROM shown
JOIN shop_orders USING (load_date)
LEFT JOIN order_items USING (load_date, order_id)
LEFT JOIN customers USING (load_date, customer_id)
WHERE order_status = 'delivered'
GROUP BY publish_no, load_date, customer_state
