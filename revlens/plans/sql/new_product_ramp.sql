-- new_product_ramp: restated in plain SQL over the raw tables.
WITH sales AS (
    SELECT * FROM product_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC, batch_id DESC) = 1
)
SELECT sku, period, CAST(coalesce(sum(revenue_usd), 0) AS DECIMAL(38, 2)) AS revenue,
       CAST(coalesce(sum(units_sold), 0) AS BIGINT) AS units
FROM (
    SELECT s.sku, s.revenue_usd, s.units_sold, CAST(floor((s.sale_date - c.launch_date) / 91) + 1 AS INTEGER) AS period
    FROM sales s JOIN product_catalog c ON s.sku = c.sku
    WHERE s.sale_date IS NOT NULL AND s.sale_date - c.launch_date BETWEEN 0 AND 363
)
GROUP BY sku, period
