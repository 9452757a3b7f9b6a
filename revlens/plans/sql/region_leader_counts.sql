-- region_leader_counts: restated over the raw feed, latest delivered version of each sale.
WITH sales AS (
    SELECT * FROM product_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC, batch_id DESC) = 1
)
SELECT product_name, count(*) AS regions_led
FROM (
    SELECT region, product_name,
           rank() OVER (PARTITION BY region ORDER BY sum(revenue_usd) DESC NULLS FIRST) AS rnk
    FROM sales GROUP BY region, product_name
)
WHERE rnk = 1
GROUP BY product_name
