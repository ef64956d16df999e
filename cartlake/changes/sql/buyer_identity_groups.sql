-- Buyer ids that chains of shared customer records connect.
WITH RECURSIVE records AS (
    SELECT DISTINCT customer_id, customer_unique_id
    FROM customers
    WHERE customer_unique_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.customer_unique_id AS here, b.customer_unique_id AS there
    FROM records AS a
    JOIN records AS b USING (customer_id)
), reach AS (
    SELECT customer_unique_id, customer_unique_id AS reached FROM records
    UNION
    SELECT customer_unique_id, there FROM reach JOIN links ON reached = here
)
SELECT customer_unique_id, min(reached) AS identity_id, count(*) AS group_size
FROM reach
GROUP BY customer_unique_id
