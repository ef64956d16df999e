-- Broken links between the tables of every load.
WITH links (from_table, to_table, link) AS (
    VALUES ('shop_orders', 'customers', 'customer'),
           ('shop_orders', 'order_items', 'order'),
           ('shop_orders', 'order_payments', 'order'),
           ('order_items', 'shop_orders', 'order'),
           ('order_payments', 'shop_orders', 'order'),
           ('order_items', 'products', 'product'),
           ('order_items', 'sellers', 'seller')
), uses (table_name, link, load_date, id) AS (
    SELECT 'shop_orders', 'customer', load_date, customer_id FROM shop_orders
    UNION ALL SELECT 'shop_orders', 'order', load_date, order_id FROM shop_orders
    UNION ALL SELECT 'order_items', 'order', load_date, order_id FROM order_items
    UNION ALL SELECT 'order_items', 'product', load_date, product_id FROM order_items
    UNION ALL SELECT 'order_items', 'seller', load_date, seller_id FROM order_items
    UNION ALL SELECT 'order_payments', 'order', load_date, order_id FROM order_payments
    UNION ALL SELECT 'products', 'product', load_date, product_id FROM products
    UNION ALL SELECT 'sellers', 'seller', load_date, seller_id FROM sellers
    UNION ALL SELECT 'customers', 'customer', load_date, customer_id FROM customers
), present AS (
    SELECT DISTINCT table_name AS to_table, link, load_date, id, true AS found FROM uses
)
SELECT from_table,
       to_table,
       load_date,
       count(*) AS row_count,
       count(*) - count(id) AS null_key_rows,
       count(id) FILTER (found IS NULL) AS orphan_rows,
       count(DISTINCT id) FILTER (found IS NULL) AS orphan_keys
FROM (SELECT table_name AS from_table, link, load_date, id FROM uses)
JOIN links USING (from_table, link)
LEFT JOIN present USING (to_table, link, load_date, id)
GROUP BY ALL
