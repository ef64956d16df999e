-- Each order's smallest row of its newest load.
SELECT * EXCLUDE (load_date),
       min(load_date) OVER (PARTITION BY order_id) AS first_load_date,
       load_date AS last_load_date,
       load_date < (SELECT max(load_date) FROM shop_orders) AS is_deleted
FROM shop_orders
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY load_date DESC, customer_id, order_status, order_purchase_timestamp, order_approved_at,
             order_delivered_carrier_date, order_delivered_customer_date,
             order_estimated_delivery_date) = 1
