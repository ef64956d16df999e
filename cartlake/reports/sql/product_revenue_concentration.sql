-- All products with positive delivered revenue, ranked, with the cumulative share.
WITH totals AS (
    SELECT product_id,
           TRY_CAST(sum(TRY_CAST(price AS DECIMAL(24, 6))) AS DECIMAL(18, 2)) AS sales_total
    FROM order_items
    SEMI JOIN (FROM shop_orders WHERE order_status = 'delivered') USING (load_date, order_id)
    WHERE load_date = DATE '2025-05-22' AND product_id IS NOT NULL
    GROUP BY product_id
)
SELECT product_id,
       sales_total,
       row_number() OVER best_first AS sales_rank,
       (sum(sales_total) OVER best_first)::DOUBLE / sum(sales_total) OVER () AS cumulative_share
FROM totals
WHERE sales_total > 0
WINDOW best_first AS (ORDER BY sales_total DESC, product_id)
