-- avg_revenue_by_region_year: restated over the raw feed, latest delivered version of each sale.
WITH sales AS (
    SELECT * FROM product_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC, batch_id DESC) = 1
)
SELECT region, CAST(sum(revenue_usd) AS DOUBLE) / count(revenue_usd) AS revenue, year
FROM sales GROUP BY region, year
ORDER BY revenue DESC NULLS FIRST, region, year
