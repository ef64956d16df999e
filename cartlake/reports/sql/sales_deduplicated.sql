-- The consolidated report from tables with unified spellings and one row per key.
WITH clean_orders AS (
    SELECT order_id, customer_id, nullif(trim(lower(order_status), ' '), '') AS status
    FROM shop_orders
    WHERE load_date = DATE '2025-05-22' AND order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY customer_id, status) = 1
), clean_items AS (
    SELECT order_id, product_id, TRY_CAST(price AS DECIMAL(24, 6)) AS amount
    FROM order_items
    WHERE load_date = DATE '2025-05-22' AND order_id IS NOT NULL AND order_item_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id, order_item_id
        ORDER BY product_id, seller_id, shipping_limit_date, price, freight_value) = 1
), clean_products AS (
    SELECT product_id, nullif(trim(lower(product_category_name), ' '), '') AS category
    FROM products
    WHERE load_date = DATE '2025-05-22'
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY category) = 1
), clean_customers AS (
    SELECT customer_id, nullif(trim(upper(customer_state), ' '), '') AS state
    FROM customers
    WHERE load_date = DATE '2025-05-22'
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY customer_unique_id, customer_zip_code_prefix, customer_city, state) = 1
)
SELECT state AS sales_state,
       category AS sales_product_category,
       TRY_CAST(sum(amount) AS DECIMAL(18, 2)) AS sales_total,
       count(amount) AS sales_qty_items_sold
FROM clean_orders
LEFT JOIN clean_items USING (order_id)
LEFT JOIN clean_products USING (product_id)
LEFT JOIN clean_customers USING (customer_id)
WHERE status = 'delivered'
GROUP BY ALL
