-- Items that each seller handed to the carrier after their shipping limit.
WITH handovers AS (
    SELECT load_date,
           order_id,
           min(try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S')) AS handed_over
    FROM shop_orders
    GROUP BY ALL
), dispatched AS (
    SELECT seller_id,
           date_diff('second', try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S'), handed_over)
               AS overdue
    FROM order_items
    JOIN handovers USING (load_date, order_id)
    WHERE load_date = DATE '2025-05-22' AND seller_id IS NOT NULL AND overdue IS NOT NULL
)
SELECT seller_id,
       count(*) AS dispatched_items,
       count(*) FILTER (overdue > 0) AS late_items,
       avg(overdue) FILTER (overdue > 0) / 3600 AS mean_hours_late
FROM dispatched
GROUP BY seller_id
