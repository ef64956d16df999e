-- The ten products with the highest delivered revenue in each state.
WITH totals AS (
    SELECT customer_state,
           product_id,
           TRY_CAST(sum(TRY_CAST(price AS DECIMAL(24, 6))) AS DECIMAL(18, 2)) AS sales_total,
           count(price) AS items_sold
    FROM shop_orders
    JOIN order_items USING (load_date, order_id)
    LEFT JOIN customers USING (load_date, customer_id)
    WHERE load_date = DATE '2025-05-22' AND order_status = 'delivered' AND product_id IS NOT NULL
    GROUP BY ALL
)
SELECT customer_state,
       row_number() OVER (PARTITION BY customer_state ORDER BY sales_total DESC, product_id)
           ::INTEGER AS sales_rank,
       product_id,
       sales_total,
       items_sold
FROM totals
WHERE sales_total IS NOT NULL
QUALIFY sales_rank <= 10
