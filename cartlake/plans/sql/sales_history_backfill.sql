-- The state report of every run date whose load of the day before is in all three tables.
SELECT load_date + 1 AS run_date,
       customer_state AS sales_customer_state,
       TRY_CAST(sum(TRY_CAST(price AS DECIMAL(24, 6))) AS DECIMAL(18, 2)) AS sales_total,
       strftime(load_date, '%Y') AS "YEAR",
       strftime(load_date, '%m') AS "MONTH",
       strftime(load_date, '%d') AS "DAY"
FROM shop_orders
LEFT JOIN order_items USING (load_date, order_id)
LEFT JOIN customers USING (load_date, customer_id)
WHERE run_date BETWEEN DATE '2025-04-23' AND DATE '2025-05-23' AND order_status = 'delivered'
  AND load_date IN (SELECT load_date FROM order_items INTERSECT SELECT load_date FROM customers)
GROUP BY load_date, customer_state
