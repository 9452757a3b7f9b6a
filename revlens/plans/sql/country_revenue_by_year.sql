-- country_revenue_by_year: restated over the raw feed, latest delivered version of each sale.
WITH sales AS (
    SELECT * FROM product_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC, batch_id DESC) = 1
)
SELECT region, country, CAST(year AS INTEGER) AS year, CAST(sum(revenue_usd) AS DECIMAL(38, 2)) AS revenue
FROM sales GROUP BY region, country, year
