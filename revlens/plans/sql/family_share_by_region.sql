-- family_share_by_region: restated over the raw feed, latest delivered version of each sale.
WITH sales AS (
    SELECT * FROM product_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC, batch_id DESC) = 1
)
SELECT region, family_revenue, revenue,
       CAST(family_revenue AS DOUBLE) / nullif(CAST(revenue AS DOUBLE), 0) AS share
FROM (
    SELECT region,
           CAST(coalesce(sum(revenue_usd) FILTER (WHERE contains(product_name, 'Book')), 0) AS DECIMAL(38, 2)) AS family_revenue,
           CAST(sum(revenue_usd) AS DECIMAL(38, 2)) AS revenue
    FROM sales GROUP BY region
)
