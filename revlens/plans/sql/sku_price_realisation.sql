-- sku_price_realisation: restated in plain SQL over the raw tables.
WITH sales AS (
    SELECT * FROM product_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC, batch_id DESC) = 1
)
SELECT s.sku, CAST(date_trunc('quarter', s.sale_date) AS DATE) AS quarter_start,
       CAST(sum(s.units_sold) AS BIGINT) AS units, CAST(sum(s.revenue_usd) AS DECIMAL(38, 2)) AS revenue,
       max(c.list_price_usd) AS list_price_usd,
       CAST(sum(s.revenue_usd) AS DOUBLE) / nullif(CAST(sum(s.units_sold) AS DOUBLE), 0) AS realised_price,
       1.0 - (CAST(sum(s.revenue_usd) AS DOUBLE) / nullif(CAST(sum(s.units_sold) AS DOUBLE), 0))
             / nullif(CAST(max(c.list_price_usd) AS DOUBLE), 0) AS discount_depth
FROM sales s JOIN product_catalog c ON s.sku = c.sku
WHERE s.sale_date IS NOT NULL AND s.units_sold IS NOT NULL AND s.revenue_usd IS NOT NULL
GROUP BY s.sku, quarter_start
