-- bottom_products_in_year: restated over the raw feed, latest delivered version of each sale.
WITH sales AS (
    SELECT * FROM product_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC, batch_id DESC) = 1
)
SELECT product_name, CAST(sum(revenue_usd) AS DECIMAL(38, 2)) AS revenue
FROM sales WHERE year = 2024
GROUP BY product_name
ORDER BY revenue ASC NULLS LAST, product_name NULLS LAST
LIMIT 3
