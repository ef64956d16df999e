-- Items priced above five times, or below a fifth of, their product's median.
WITH priced AS (
    SELECT order_id, order_item_id, product_id, TRY_CAST(price AS DECIMAL(24, 6)) AS price
    FROM order_items
    WHERE load_date = DATE '2025-05-22' AND product_id IS NOT NULL
), medians AS (
    SELECT product_id, quantile_disc(price, 0.5) AS median_price
    FROM priced
    GROUP BY product_id
    HAVING count(price) >= 5 AND median_price > 0
)
SELECT *,
       CASE WHEN price > 5 * median_price THEN 'high'
            WHEN 5 * price < median_price THEN 'low' END AS direction
FROM priced
JOIN medians USING (product_id)
WHERE direction IS NOT NULL
