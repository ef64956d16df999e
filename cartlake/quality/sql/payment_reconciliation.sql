-- What each order cost, against what was paid for it.
WITH amounts AS (
    SELECT load_date, order_id, 'due' AS side,
           TRY_CAST(unnest([price, freight_value]) AS DECIMAL(24, 6)) AS amount
    FROM order_items
    UNION ALL
    SELECT load_date, order_id, 'paid', TRY_CAST(payment_value AS DECIMAL(24, 6))
    FROM order_payments
)
SELECT order_id,
       TRY_CAST(sum(amount) FILTER (side = 'due') AS DECIMAL(18, 2)) AS due_total,
       TRY_CAST(sum(amount) FILTER (side = 'paid') AS DECIMAL(18, 2)) AS paid_total,
       (paid_total - due_total)::DECIMAL(18, 2) AS difference,
       CASE WHEN NOT bool_or(side = 'due') THEN 'no_items'
            WHEN NOT bool_or(side = 'paid') THEN 'no_payment'
            WHEN count(amount) < count(*) THEN 'unreadable'
            WHEN difference > 0 THEN 'overpaid'
            WHEN difference < 0 THEN 'underpaid'
            ELSE 'settled' END AS verdict
FROM amounts
WHERE load_date = DATE '2025-05-22' AND order_id IS NOT NULL
GROUP BY order_id
