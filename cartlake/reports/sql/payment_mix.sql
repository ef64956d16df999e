-- How delivered orders are paid in each state.
SELECT customer_state,
       payment_type,
       count(*) AS payment_count,
       count(DISTINCT order_id) AS order_count,
       TRY_CAST(sum(TRY_CAST(payment_value AS DECIMAL(24, 6))) AS DECIMAL(18, 2)) AS paid_total,
       avg(TRY_CAST(payment_installments AS BIGINT))
           FILTER (regexp_full_match(payment_installments, ' *\+?0*[1-9]\d* *'))
           AS mean_installments
FROM shop_orders
JOIN order_payments USING (load_date, order_id)
LEFT JOIN customers USING (load_date, customer_id)
WHERE load_date = DATE '2025-05-22' AND order_status = 'delivered'
GROUP BY ALL
