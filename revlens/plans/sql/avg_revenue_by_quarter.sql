-- avg_revenue_by_quarter: restated over the raw feed, latest delivered version of each sale.
WITH sales AS (
    SELECT * FROM product_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC, batch_id DESC) = 1
)
SELECT quarter, year, CAST(sum(revenue_usd) AS DOUBLE) / count(revenue_usd) AS revenue
FROM sales GROUP BY year, quarter
ORDER BY quarter DESC NULLS FIRST, year
