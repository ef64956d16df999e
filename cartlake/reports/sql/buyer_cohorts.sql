-- Buyers of each first-purchase month who are active in later months.
WITH active AS (
    SELECT DISTINCT
           customer_unique_id,
           date_trunc('month', try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S'))::DATE
               AS active_month
    FROM shop_orders
    JOIN customers USING (load_date, customer_id)
    WHERE load_date = DATE '2025-05-22' AND order_status = 'delivered'
      AND customer_unique_id IS NOT NULL AND active_month IS NOT NULL
), cohorts AS (
    SELECT min(active_month) OVER (PARTITION BY customer_unique_id) AS cohort_month,
           date_diff('month', cohort_month, active_month)::INTEGER AS months_since
    FROM active
)
SELECT cohort_month,
       months_since,
       count(*) AS buyer_count,
       count(*) / first(count(*)) OVER (PARTITION BY cohort_month ORDER BY months_since)
           AS retention
FROM cohorts
GROUP BY cohort_month, months_since
