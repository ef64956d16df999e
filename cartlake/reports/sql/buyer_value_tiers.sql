-- Every buyer's delivered spend and its exact tier.
WITH bought AS (
    SELECT DISTINCT load_date, customer_unique_id, order_id
    FROM shop_orders
    JOIN customers USING (load_date, customer_id)
    WHERE load_date = DATE '2025-05-22' AND order_status = 'delivered'
      AND customer_unique_id IS NOT NULL AND order_id IS NOT NULL
), buyers AS (
    SELECT customer_unique_id,
           count(DISTINCT order_id) AS order_count,
           TRY_CAST(sum(TRY_CAST(price AS DECIMAL(24, 6))) AS DECIMAL(18, 2)) AS spend_total
    FROM bought
    LEFT JOIN order_items USING (load_date, order_id)
    GROUP BY customer_unique_id
)
SELECT *,
       CASE WHEN spend_total <= quantile_disc(spend_total, 0.33) OVER () THEN 'baixo'
            WHEN spend_total <= quantile_disc(spend_total, 0.66) OVER () THEN 'medio'
            WHEN spend_total IS NOT NULL THEN 'alto' END AS value_tier
FROM buyers
