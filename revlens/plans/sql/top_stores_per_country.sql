-- top_stores_per_country: restated over the raw feed, latest delivered version of each sale.
WITH sales AS (
    SELECT * FROM product_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC, batch_id DESC) = 1
)
SELECT country, store_code, revenue, CAST(rnk AS INTEGER) AS rank
FROM (
    SELECT country, store_code, CAST(sum(revenue_usd) AS DECIMAL(38, 2)) AS revenue,
           rank() OVER (PARTITION BY country ORDER BY sum(revenue_usd) DESC NULLS FIRST) AS rnk
    FROM sales GROUP BY country, store_code
)
WHERE rnk <= 5
