-- Order rows that cannot be right, each with its first fault.
WITH parsed AS (
    SELECT order_id,
           customer_id,
           order_status,
           [order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
            order_delivered_customer_date, order_estimated_delivery_date] AS texts,
           [try_strptime(written, '%Y-%m-%d %H:%M:%S') FOR written IN texts] AS t
    FROM shop_orders
    WHERE load_date = DATE '2025-05-22'
)
SELECT order_id,
       order_status,
       CASE WHEN order_id IS NULL OR customer_id IS NULL THEN 'no_id'
            WHEN list_count(t) < list_count(texts) THEN 'bad_time'
            WHEN t[1] IS NULL THEN 'no_purchase_time'
            WHEN t[2] < t[1] OR t[3] < greatest(t[1], t[2]) OR t[4] < greatest(t[1], t[2], t[3])
                THEN 'out_of_order'
            WHEN order_status = 'delivered' AND t[4] IS NULL THEN 'no_delivery_time' END AS fault
FROM parsed
WHERE fault IS NOT NULL
