-- revenue_by_name_pattern: restated in plain SQL over the raw tables.
WITH sales AS (
    SELECT * FROM product_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC, batch_id DESC) = 1
)
SELECT pattern, year, count(*) FILTER (product_name LIKE pattern ESCAPE '\') AS n_sales,
       CAST(sum(revenue_usd) FILTER (product_name LIKE pattern ESCAPE '\') AS DECIMAL(38, 2)) AS revenue,
       (sum(revenue_usd) FILTER (product_name LIKE pattern ESCAPE '\'))::DOUBLE
       / nullif(count(revenue_usd) FILTER (product_name LIKE pattern ESCAPE '\'), 0) AS average
FROM sales, (VALUES ('%Buds%'), ('%Book%'), ('%Phone%'), ('Nimbus Phone __')) AS patterns(pattern)
GROUP BY pattern, year
