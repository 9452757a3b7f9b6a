-- basket_size_distribution: restated over the raw feed, latest delivered version of each sale.
WITH sales AS (
    SELECT * FROM product_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC, batch_id DESC) = 1
)
SELECT lines, count(*) AS n_orders
FROM (SELECT order_ref, count(DISTINCT sale_id) AS lines FROM sales GROUP BY order_ref)
GROUP BY lines
