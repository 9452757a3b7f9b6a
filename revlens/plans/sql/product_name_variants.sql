-- product_name_variants: restated in plain SQL over the raw tables.
WITH sales AS (
    SELECT * FROM product_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC, batch_id DESC) = 1
)
SELECT norm_name, list_sort(list_distinct(list(product_name))) AS variants,
       count(DISTINCT product_name) AS n_variants, count(*) AS n_sales
FROM (
    SELECT product_name,
           lower(regexp_replace(regexp_replace(product_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS norm_name
    FROM sales WHERE product_name IS NOT NULL
)
GROUP BY norm_name
