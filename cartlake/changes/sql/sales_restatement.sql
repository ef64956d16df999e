-- Each purchase month's delivered revenue according to two loads.
WITH delivered AS (
    SELECT load_date,
           order_id,
           date_trunc('month', min(try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')))
               ::DATE AS purchase_month
    FROM shop_orders
    WHERE load_date IN (DATE '2025-04-22', DATE '2025-05-22') AND order_status = 'delivered'
    GROUP BY load_date, order_id
)
SELECT purchase_month,
       TRY_CAST(sum(TRY_CAST(price AS DECIMAL(24, 6))) FILTER (load_date = DATE '2025-04-22')
                AS DECIMAL(18, 2)) AS old_total,
       TRY_CAST(sum(TRY_CAST(price AS DECIMAL(24, 6))) FILTER (load_date = DATE '2025-05-22')
                AS DECIMAL(18, 2)) AS new_total,
       (coalesce(new_total, 0) - coalesce(old_total, 0))::DECIMAL(18, 2) AS difference
FROM delivered
JOIN order_items USING (load_date, order_id)
GROUP BY purchase_month
