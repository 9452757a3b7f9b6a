-- web_share_by_region: restated over the raw feed, latest delivered version of each sale.
WITH sales AS (
    SELECT * FROM product_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC, batch_id DESC) = 1
)
SELECT region, revenue, web_revenue,
       CAST(web_revenue AS DOUBLE) / nullif(CAST(revenue AS DOUBLE), 0) AS web_share
FROM (
    SELECT region, CAST(sum(revenue_usd) AS DECIMAL(38, 2)) AS revenue,
           CAST(coalesce(sum(revenue_usd) FILTER (WHERE starts_with(store_code, 'WEB-')), 0) AS DECIMAL(38, 2)) AS web_revenue
    FROM sales GROUP BY region
)
