-- revenue_growth_qoq: restated over the raw feed, latest delivered version of each sale.
WITH sales AS (
    SELECT * FROM product_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC, batch_id DESC) = 1
), quarterly AS (
    SELECT region, CAST(date_trunc('quarter', sale_date) AS DATE) AS quarter_start, CAST(sum(revenue_usd) AS DECIMAL(38, 2)) AS revenue
    FROM sales WHERE sale_date IS NOT NULL GROUP BY region, quarter_start
)
SELECT a.region, a.quarter_start, a.revenue, b.revenue AS prior_revenue,
       CAST(a.revenue - b.revenue AS DOUBLE) / nullif(CAST(b.revenue AS DOUBLE), 0) AS growth
FROM quarterly a LEFT JOIN quarterly b
  ON a.region IS NOT DISTINCT FROM b.region AND b.quarter_start = CAST(a.quarter_start - INTERVAL 3 MONTH AS DATE)
