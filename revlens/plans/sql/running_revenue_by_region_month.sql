-- running_revenue_by_region_month: restated over the raw feed, latest delivered version of each sale.
WITH sales AS (
    SELECT * FROM product_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC, batch_id DESC) = 1
)
SELECT region, month, revenue,
       CAST(sum(revenue) OVER (PARTITION BY region ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38, 2)) AS cumulative
FROM (SELECT region, CAST(date_trunc('month', sale_date) AS DATE) AS month,
           CAST(coalesce(sum(revenue_usd), 0) AS DECIMAL(38, 2)) AS revenue
    FROM sales WHERE sale_date IS NOT NULL GROUP BY region, month)
