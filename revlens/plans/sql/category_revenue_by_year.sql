-- category_revenue_by_year: restated over the raw feed, latest delivered version of each sale.
WITH sales AS (
    SELECT * FROM product_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC, batch_id DESC) = 1
)
SELECT category, CAST(sum(revenue_usd) AS DECIMAL(38, 2)) AS revenue, year
FROM sales GROUP BY category, year
ORDER BY revenue DESC NULLS FIRST, category, year
