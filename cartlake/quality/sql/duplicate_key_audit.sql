-- Null, repeated and conflicting keys of every table and load.
WITH keyed AS (
    SELECT 'shop_orders' AS table_name, load_date, [order_id] AS id, to_json(t) AS content
    FROM shop_orders AS t
    UNION ALL
    SELECT 'order_items', load_date, [order_id, order_item_id], to_json(t) FROM order_items AS t
    UNION ALL
    SELECT 'order_payments', load_date, [order_id, payment_sequential], to_json(t)
    FROM order_payments AS t
    UNION ALL
    SELECT 'products', load_date, [product_id], to_json(t) FROM products AS t
    UNION ALL
    SELECT 'sellers', load_date, [seller_id], to_json(t) FROM sellers AS t
    UNION ALL
    SELECT 'customers', load_date, [customer_id], to_json(t) FROM customers AS t
), per_key AS (
    SELECT table_name,
           load_date,
           list_count(id) = len(id) AS is_complete,
           count(*) AS copies,
           count(DISTINCT content) AS variants
    FROM keyed
    GROUP BY table_name, load_date, id
)
SELECT table_name,
       load_date,
       sum(copies)::BIGINT AS row_count,
       coalesce(sum(copies) FILTER (NOT is_complete), 0)::BIGINT AS null_key_rows,
       count(*) FILTER (is_complete) AS key_count,
       count(*) FILTER (is_complete AND copies > 1) AS repeated_keys,
       count(*) FILTER (is_complete AND variants > 1) AS conflicting_keys
FROM per_key
GROUP BY ALL
