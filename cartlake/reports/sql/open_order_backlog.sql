-- Open orders on each day, waiting for the carrier or in transit.
WITH milestones AS (
    SELECT min(try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S'))::DATE AS bought,
           min(try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S'))::DATE AS shipped,
           min(try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S'))::DATE AS arrived
    FROM shop_orders
    WHERE load_date = DATE '2025-05-22' AND order_id IS NOT NULL
    GROUP BY order_id
    HAVING count(*) FILTER (order_status IN ('canceled', 'out_of_stock')) = 0
), calendar AS (
    SELECT unnest(generate_series(DATE '2024-01-01', DATE '2025-05-22', INTERVAL 1 DAY))::DATE
        AS backlog_date
)
SELECT backlog_date,
       count(bought) - count(*) FILTER (shipped <= backlog_date) AS waiting,
       count(*) FILTER (shipped <= backlog_date) AS in_transit
FROM calendar
LEFT JOIN milestones ON bought <= backlog_date AND backlog_date < coalesce(arrived, 'infinity')
GROUP BY backlog_date
