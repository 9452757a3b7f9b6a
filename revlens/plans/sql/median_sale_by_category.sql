-- median_sale_by_category: restated over the raw feed, latest delivered version of each sale.
WITH sales AS (
    SELECT * FROM product_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC, batch_id DESC) = 1
)
SELECT category, count(revenue_usd) AS n, CAST(quantile_cont(revenue_usd, 0.5) AS DOUBLE) AS median
FROM sales GROUP BY category
