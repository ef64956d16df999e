-- Each product's mean selling price.
SELECT product_id,
       count(*) AS line_count,
       count(TRY_CAST(price AS DECIMAL(24, 6))) AS priced_count,
       sum(TRY_CAST(price AS DECIMAL(24, 6)))::DOUBLE / priced_count AS avg_price
FROM order_items
WHERE load_date = DATE '2025-05-22'
GROUP BY product_id
