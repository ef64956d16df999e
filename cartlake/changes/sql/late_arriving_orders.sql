-- Orders that first appeared after the load that was due to hold them.
WITH firsts AS (
    SELECT order_id,
           load_date AS first_load_date,
           min(try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S'))::DATE AS purchase_date
    FROM shop_orders
    WHERE order_id IS NOT NULL
    GROUP BY order_id, load_date
    QUALIFY load_date = min(load_date) OVER (PARTITION BY order_id)
)
SELECT order_id,
       purchase_date,
       min(load_date) AS due_load_date,
       first_load_date,
       (first_load_date - min(load_date))::INTEGER AS days_late
FROM firsts
JOIN (SELECT DISTINCT load_date FROM shop_orders)
  ON load_date >= purchase_date AND load_date < first_load_date
GROUP BY order_id, purchase_date, first_load_date
