-- Orders without a payment in their load, and whether the next day's load has one.
SELECT DISTINCT
       order_id,
       load_date,
       CASE WHEN EXISTS (FROM order_payments AS p
                         WHERE p.order_id = o.order_id AND p.load_date = o.load_date + 1)
            THEN 'next_day' ELSE 'missing' END AS outcome
FROM shop_orders AS o
ANTI JOIN order_payments USING (order_id, load_date)
WHERE order_id IS NOT NULL
