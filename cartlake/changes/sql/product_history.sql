-- One row per product and unbroken run of loads with the same attributes.
WITH loads AS (
    SELECT load_date,
           row_number() OVER (ORDER BY load_date) AS load_no,
           lead(load_date) OVER (ORDER BY load_date) AS next_load
    FROM products
    GROUP BY load_date
), chosen AS (
    SELECT load_date,
           product_id,
           min(struct_pack(
               product_category_name, product_name_lenght, product_description_lenght,
               product_photos_qty, product_weight_g, product_length_cm, product_height_cm,
               product_width_cm)) AS attributes
    FROM products
    WHERE product_id IS NOT NULL
    GROUP BY ALL
), runs AS (
    SELECT *,
           load_no - row_number() OVER (PARTITION BY product_id, attributes ORDER BY load_no) AS run
    FROM chosen
    JOIN loads USING (load_date)
), versions AS (
    SELECT product_id,
           attributes,
           min(load_date) AS valid_from,
           last(next_load ORDER BY load_date) AS valid_to
    FROM runs
    GROUP BY product_id, attributes, run
)
SELECT product_id, attributes.*, valid_from, valid_to
FROM versions
