-- Orders whose set of rows differs between two loads, and the columns whose sets of values do.
WITH states AS (
    SELECT load_date,
           order_id,
           list_sort(list(DISTINCT [
               customer_id, order_status, order_purchase_timestamp, order_approved_at,
               order_delivered_carrier_date, order_delivered_customer_date,
               order_estimated_delivery_date])) AS whole_rows,
           list_sort(list(DISTINCT COLUMNS(* EXCLUDE (load_date, order_id))))
    FROM shop_orders
    WHERE order_id IS NOT NULL
    GROUP BY load_date, order_id
)
SELECT order_id,
       CASE WHEN a.order_id IS NULL THEN 'insert'
            WHEN b.order_id IS NULL THEN 'delete'
            ELSE 'update' END AS change_type,
       CASE WHEN change_type = 'update' THEN concat_ws(
           ',',
           CASE WHEN a.customer_id IS DISTINCT FROM b.customer_id THEN 'customer_id' END,
           CASE WHEN a.order_status IS DISTINCT FROM b.order_status THEN 'order_status' END,
           CASE WHEN a.order_purchase_timestamp IS DISTINCT FROM b.order_purchase_timestamp
                THEN 'order_purchase_timestamp' END,
           CASE WHEN a.order_approved_at IS DISTINCT FROM b.order_approved_at
                THEN 'order_approved_at' END,
           CASE WHEN a.order_delivered_carrier_date IS DISTINCT FROM b.order_delivered_carrier_date
                THEN 'order_delivered_carrier_date' END,
           CASE WHEN a.order_delivered_customer_date
                     IS DISTINCT FROM b.order_delivered_customer_date
                THEN 'order_delivered_customer_date' END,
           CASE WHEN a.order_estimated_delivery_date
                     IS DISTINCT FROM b.order_estimated_delivery_date
                THEN 'order_estimated_delivery_date' END
       ) END AS changed_columns
FROM (FROM states WHERE load_date = DATE '2025-05-21') AS a
FULL JOIN (FROM states WHERE load_date = DATE '2025-05-22') AS b USING (order_id)
WHERE a.whole_rows IS DISTINCT FROM b.whole_rows
