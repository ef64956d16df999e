-- The size of every load against the one before, allowing five percent per day, forty at most.
WITH loads (table_name, load_date) AS (
    SELECT 'shop_orders', load_date FROM shop_orders
    UNION ALL SELECT 'order_items', load_date FROM order_items
    UNION ALL SELECT 'order_payments', load_date FROM order_payments
    UNION ALL SELECT 'products', load_date FROM products
    UNION ALL SELECT 'sellers', load_date FROM sellers
    UNION ALL SELECT 'customers', load_date FROM customers
), counts AS (
    SELECT table_name, load_date, count(*) AS n FROM loads GROUP BY ALL
), steps AS (
    SELECT table_name,
           load_date,
           coalesce(n, 0) AS row_count,
           lag(coalesce(n, 0)) OVER history AS previous_count,
           load_date - lag(load_date) OVER history AS days_between
    FROM unnest(['shop_orders', 'order_items', 'order_payments', 'products', 'sellers',
                 'customers']) AS names(table_name)
    CROSS JOIN (SELECT DISTINCT load_date FROM counts)
    LEFT JOIN counts USING (table_name, load_date)
    WINDOW history AS (PARTITION BY table_name ORDER BY load_date)
)
SELECT * EXCLUDE (days_between),
       CASE WHEN row_count = 0 THEN 'absent'
            WHEN previous_count IS NULL THEN 'first'
            WHEN 100 * abs(row_count - previous_count)
                 <= previous_count * least(5 * days_between, 40) THEN 'steady'
            WHEN row_count < previous_count THEN 'shrank'
            ELSE 'jumped' END AS verdict
FROM steps
