-- Delivered revenue per category and purchase month, against the calendar month before.
WITH totals AS (
    SELECT product_category_name,
           date_trunc('month', try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S'))::DATE
               AS purchase_month,
           TRY_CAST(sum(TRY_CAST(price AS DECIMAL(24, 6))) AS DECIMAL(18, 2)) AS sales_total
    FROM shop_orders
    LEFT JOIN order_items USING (load_date, order_id)
    LEFT JOIN products USING (load_date, product_id)
    WHERE load_date = DATE '2025-05-22' AND order_status = 'delivered'
      AND purchase_month IS NOT NULL
    GROUP BY ALL
)
SELECT this.*,
       previous.sales_total AS previous_total,
       (this.sales_total - previous.sales_total)::DOUBLE / nullif(previous.sales_total, 0) AS growth
FROM totals AS this
LEFT JOIN totals AS previous
       ON previous.product_category_name IS NOT DISTINCT FROM this.product_category_name
      AND previous.purchase_month + INTERVAL 1 MONTH = this.purchase_month
