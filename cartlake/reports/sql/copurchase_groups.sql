-- Families of products that chains of regular joint purchases connect.
WITH RECURSIVE members AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM order_items
    WHERE load_date = DATE '2025-05-22' AND order_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY order_id, product_id
), links AS (
    SELECT a.product_id AS here, b.product_id AS there
    FROM members AS a
    JOIN members AS b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY ALL
    HAVING count(*) >= 2 AND 20 * count(*) >= max(greatest(a.baskets, b.baskets))
), reach AS (
    SELECT product_id, product_id AS reached FROM members
    UNION
    SELECT product_id, there FROM reach JOIN links ON reached = here
)
SELECT product_id, min(reached) AS family_id, count(*) AS family_size
FROM reach
GROUP BY product_id
