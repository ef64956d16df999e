-- Products by their exact price tier in two loads.
WITH sums AS (
    SELECT load_date,
           product_id,
           (sum(TRY_CAST(price AS DECIMAL(24, 6))) * 1000000)::HUGEINT AS millionths,
           count(TRY_CAST(price AS DECIMAL(24, 6))) AS n
    FROM order_items
    WHERE load_date IN (DATE '2025-04-22', DATE '2025-05-22')
    GROUP BY load_date, product_id
), means AS (
    -- Whole-number arithmetic rounds half-up exactly.
    SELECT load_date,
           product_id,
           ((2 * millionths + sign(millionths) * n) // (2 * n) * 0.000001)::DECIMAL(24, 6)
               AS avg_price
    FROM sums
), tiers AS (
    SELECT load_date,
           product_id,
           CASE WHEN count(avg_price) OVER by_load = 0 THEN NULL
                WHEN avg_price <= quantile_disc(avg_price, 0.33) OVER by_load THEN 'baixo'
                WHEN avg_price <= quantile_disc(avg_price, 0.66) OVER by_load THEN 'medio'
                ELSE 'alto' END AS tier
    FROM means
    WINDOW by_load AS (PARTITION BY load_date)
), moves AS (
    SELECT min(tier) FILTER (load_date = DATE '2025-04-22') AS old_tier,
           min(tier) FILTER (load_date = DATE '2025-05-22') AS new_tier
    FROM tiers
    WHERE product_id IS NOT NULL
    GROUP BY product_id
)
SELECT old_tier, new_tier, count(*) AS product_count
FROM moves
GROUP BY ALL
