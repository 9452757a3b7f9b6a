-- region_quarterly_revenue: restated over the raw feed, latest delivered version of each sale.
WITH sales AS (
    SELECT * FROM product_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC, batch_id DESC) = 1
)
SELECT region, CAST(sum(revenue_usd) AS DECIMAL(38, 2)) AS revenue, year, quarter
FROM sales WHERE region = 'Europe'
GROUP BY region, year, quarter
ORDER BY year DESC NULLS FIRST, quarter
