-- revenue_kpis: restated over the raw feed, latest delivered version of each sale.
WITH sales AS (
    SELECT * FROM product_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC, batch_id DESC) = 1
)
SELECT CAST(sum(revenue_usd) AS DECIMAL(38, 2)) AS revenue, CAST(sum(revenue_usd) AS DOUBLE) / count(revenue_usd) AS average, count(*) AS n_sales,
       count(DISTINCT product_name) AS n_products, count(DISTINCT country) AS n_countries
FROM sales
