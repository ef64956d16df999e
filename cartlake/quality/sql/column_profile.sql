-- A profile of every column of every load.
WITH cells AS (
    FROM (SELECT 'shop_orders' AS table_name, load_date, COLUMNS(* EXCLUDE (load_date))::VARCHAR
          FROM shop_orders)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (table_name, load_date)))
    UNION ALL
    FROM (SELECT 'order_items' AS table_name, load_date, COLUMNS(* EXCLUDE (load_date))::VARCHAR
          FROM order_items)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (table_name, load_date)))
    UNION ALL
    FROM (SELECT 'order_payments' AS table_name, load_date, COLUMNS(* EXCLUDE (load_date))::VARCHAR
          FROM order_payments)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (table_name, load_date)))
    UNION ALL
    FROM (SELECT 'products' AS table_name, load_date, COLUMNS(* EXCLUDE (load_date))::VARCHAR
          FROM products)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (table_name, load_date)))
    UNION ALL
    FROM (SELECT 'sellers' AS table_name, load_date, COLUMNS(* EXCLUDE (load_date))::VARCHAR
          FROM sellers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (table_name, load_date)))
    UNION ALL
    FROM (SELECT 'customers' AS table_name, load_date, COLUMNS(* EXCLUDE (load_date))::VARCHAR
          FROM customers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (table_name, load_date)))
)
SELECT table_name,
       load_date,
       column_name,
       count(*) AS row_count,
       count(*) - count(cell) AS null_count,
       count(*) FILTER (trim(cell, ' ') = '') AS blank_count,
       count(*) FILTER (trim(cell, ' ') NOT IN ('', cell)) AS padded_count,
       count(DISTINCT cell) AS distinct_count,
       max(length(cell))::INTEGER AS max_length
FROM cells
GROUP BY ALL
