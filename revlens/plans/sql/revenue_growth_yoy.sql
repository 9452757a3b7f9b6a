-- revenue_growth_yoy: restated over the raw feed, latest delivered version of each sale.
WITH sales AS (
    SELECT * FROM product_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC, batch_id DESC) = 1
), yearly AS (
    SELECT region, year, CAST(sum(revenue_usd) AS DECIMAL(38, 2)) AS revenue FROM sales WHERE year IS NOT NULL GROUP BY region, year
)
SELECT a.region, a.year, a.revenue, b.revenue AS prior_revenue,
       CAST(a.revenue - b.revenue AS DOUBLE) / nullif(CAST(b.revenue AS DOUBLE), 0) AS growth
FROM yearly a LEFT JOIN yearly b ON a.region IS NOT DISTINCT FROM b.region AND b.year = a.year - 1
