-- distinct_customers_by_country: restated over the raw feed, latest delivered version of each sale.
WITH sales AS (
    SELECT * FROM product_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC, batch_id DESC) = 1
)
SELECT country, count(DISTINCT customer_ref) AS customers
FROM sales GROUP BY country
