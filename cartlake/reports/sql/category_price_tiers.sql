-- Each priced product's exact tier among the products of its category.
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
), listings AS (
    SELECT DISTINCT product_id, product_category_name, avg_price
    FROM products
    JOIN means USING (product_id)
    WHERE load_date = DATE '2025-05-22' AND avg_price IS NOT NULL
)
SELECT *,
       quantile_disc(avg_price, 0.33) OVER (PARTITION BY product_category_name) AS low_cut,
       quantile_disc(avg_price, 0.66) OVER (PARTITION BY product_category_name) AS high_cut,
       CASE WHEN avg_price <= low_cut THEN 'baixo'
            WHEN avg_price <= high_cut THEN 'medio'
            ELSE 'alto' END AS price_category
FROM listings
