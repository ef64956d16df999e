-- The groups of two consolidated reports, with the new figures and what happened to each.
WITH reports AS (
    SELECT load_date,
           customer_state AS state,
           product_category_name AS category,
           TRY_CAST(sum(TRY_CAST(price AS DECIMAL(24, 6))) AS DECIMAL(18, 2)) AS total,
           count(price) AS sold
    FROM shop_orders
    LEFT JOIN order_items USING (load_date, order_id)
    LEFT JOIN products USING (load_date, product_id)
    LEFT JOIN customers USING (load_date, customer_id)
    WHERE order_status = 'delivered'
    GROUP BY ALL
)
SELECT coalesce(b.state, a.state) AS sales_state,
       coalesce(b.category, a.category) AS sales_product_category,
       b.total AS sales_total,
       b.sold AS sales_qty_items_sold,
       CASE WHEN a.sold IS NULL THEN 'insert'
            WHEN b.sold IS NULL THEN 'delete'
            WHEN a.total IS DISTINCT FROM b.total OR a.sold <> b.sold THEN 'update'
            ELSE 'keep' END AS change_type
FROM (FROM reports WHERE load_date = DATE '2025-05-21') AS a
FULL JOIN (FROM reports WHERE load_date = DATE '2025-05-22') AS b
       ON a.state IS NOT DISTINCT FROM b.state AND a.category IS NOT DISTINCT FROM b.category
