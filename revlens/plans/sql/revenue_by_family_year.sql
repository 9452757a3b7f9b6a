-- revenue_by_family_year: restated in plain SQL over the raw tables.
WITH sales AS (
    SELECT * FROM product_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC, batch_id DESC) = 1
)
SELECT c.family, s.year, CAST(sum(revenue_usd) AS DECIMAL(38, 2)) AS revenue, count(*) AS n_sales
FROM sales s LEFT JOIN product_catalog c ON s.sku = c.sku
GROUP BY c.family, s.year
