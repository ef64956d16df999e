-- Mean price and exact tier of every listed product.
WITH sums AS (
    SELECT product_id,
           (sum(TRY_CAST(price AS DECIMAL(24, 6))) * 1000000)::HUGEINT AS millionths,
           count(TRY_CAST(price AS DECIMAL(24, 6))) AS n
    FROM order_items
    WHERE load_date = DATE '2025-05-22'
    GROUP BY product_id
), means AS (
    -- Whole-number arithmetic rounds half-up exactly.
    SELECT product_id,
           ((2 * millionths + sign(millionths) * n) // (2 * n) * 0.000001)::DECIMAL(24, 6)
               AS avg_price
    FROM sums
), tiers AS (
    SELECT product_id,
           avg_price,
           CASE WHEN count(avg_price) OVER () = 0 THEN NULL
                WHEN avg_price <= quantile_disc(avg_price, 0.33) OVER () THEN 'baixo'
                WHEN avg_price <= quantile_disc(avg_price, 0.66) OVER () THEN 'medio'
                ELSE 'alto' END AS price_category
    FROM means
)
SELECT DISTINCT product_id, avg_price, price_category
FROM products
LEFT JOIN tiers USING (product_id)
WHERE load_date = DATE '2025-05-22' AND product_id IS NOT NULL
