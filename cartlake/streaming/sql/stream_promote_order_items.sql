-- All order items, typed and dated.
SELECT nullif(order_id, '') AS order_id,
       TRY_CAST(regexp_extract(order_item_id, '^ *[+-]?\d+ *$') AS BIGINT) AS order_item_id,
       nullif(product_id, '') AS product_id,
       nullif(seller_id, '') AS seller_id,
       try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') AS shipping_limit_date,
       TRY_CAST(price AS DECIMAL(24, 6)) AS price,
       TRY_CAST(freight_value AS DECIMAL(24, 6)) AS freight_value,
       strftime(load_date, '%Y') AS "YEAR",
       strftime(load_date, '%m') AS "MONTH",
       strftime(load_date, '%d') AS "DAY"
FROM order_items
