-- Delivered sales of every listed seller.
WITH listed AS (
    SELECT seller_id, min(seller_state) AS seller_state
    FROM sellers
    WHERE load_date = DATE '2025-05-22' AND seller_id IS NOT NULL
    GROUP BY seller_id
), sold AS (
    FROM order_items
    SEMI JOIN (FROM shop_orders WHERE order_status = 'delivered') USING (load_date, order_id)
    WHERE load_date = DATE '2025-05-22'
)
SELECT seller_id,
       seller_state,
       count(DISTINCT order_id) AS order_count,
       count(DISTINCT product_id) AS product_count,
       count(price) AS items_sold,
       TRY_CAST(sum(TRY_CAST(price AS DECIMAL(24, 6))) AS DECIMAL(18, 2)) AS sales_total,
       TRY_CAST(sum(TRY_CAST(freight_value AS DECIMAL(24, 6))) AS DECIMAL(18, 2)) AS freight_total
FROM listed
LEFT JOIN sold USING (seller_id)
GROUP BY ALL
