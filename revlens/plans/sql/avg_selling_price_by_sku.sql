-- avg_selling_price_by_sku: restated over the raw feed, latest delivered version of each sale.
WITH sales AS (
    SELECT * FROM product_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC, batch_id DESC) = 1
)
SELECT sku, CAST(sum(units_sold) AS BIGINT) AS units, CAST(sum(revenue_usd) AS DECIMAL(38, 2)) AS revenue,
       CAST(sum(revenue_usd) AS DOUBLE) / nullif(CAST(sum(units_sold) AS DOUBLE), 0) AS asp
FROM sales WHERE units_sold IS NOT NULL AND revenue_usd IS NOT NULL
GROUP BY sku
