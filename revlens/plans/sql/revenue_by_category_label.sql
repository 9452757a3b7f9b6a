-- revenue_by_category_label: restated in plain SQL over the raw tables.
WITH sales AS (
    SELECT * FROM product_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC, batch_id DESC) = 1
)
SELECT s.category_id, k.category_name, s.n_sales, s.revenue
FROM (SELECT category_id, count(*) AS n_sales, CAST(sum(revenue_usd) AS DECIMAL(38, 2)) AS revenue FROM sales GROUP BY category_id) s
LEFT JOIN category_codes k ON s.category_id = k.category_id
