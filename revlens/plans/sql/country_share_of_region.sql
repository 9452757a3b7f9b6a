-- country_share_of_region: restated over the raw feed, latest delivered version of each sale.
WITH sales AS (
    SELECT * FROM product_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC, batch_id DESC) = 1
)
SELECT region, country, revenue,
       CAST(sum(revenue) OVER (PARTITION BY region) AS DECIMAL(38, 2)) AS region_revenue,
       CAST(revenue AS DOUBLE) / nullif(CAST(sum(revenue) OVER (PARTITION BY region) AS DOUBLE), 0) AS share
FROM (SELECT region, country, CAST(sum(revenue_usd) AS DECIMAL(38, 2)) AS revenue FROM sales GROUP BY region, country)
