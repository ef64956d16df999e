-- The exact price-tier cuts of every load; null for one without a readable price.
WITH sums AS (
    SELECT load_date,
           (sum(TRY_CAST(price AS DECIMAL(24, 6))) * 1000000)::HUGEINT AS millionths,
           count(TRY_CAST(price AS DECIMAL(24, 6))) AS n
    FROM order_items
    GROUP BY load_date, product_id
), means AS (
    -- Whole-number arithmetic rounds half-up exactly.
    SELECT load_date,
           ((2 * millionths + sign(millionths) * n) // (2 * n) * 0.000001)::DECIMAL(24, 6)
               AS avg_price
    FROM sums
)
SELECT load_date,
       count(avg_price) AS product_count,
       quantile_disc(avg_price, 0.33) AS low_cut,
       quantile_disc(avg_price, 0.66) AS high_cut
FROM means
GROUP BY load_date
