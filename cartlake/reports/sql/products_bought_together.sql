-- Pairs of products that share at least two baskets, with their lift.
WITH members AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM order_items
    WHERE load_date = DATE '2025-05-22' AND order_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY order_id, product_id
)
SELECT a.product_id AS product_a,
       b.product_id AS product_b,
       count(*) AS pair_orders,
       a.baskets AS orders_a,
       b.baskets AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM members) / (a.baskets * b.baskets) AS lift
FROM members AS a
JOIN members AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count(*) >= 2
