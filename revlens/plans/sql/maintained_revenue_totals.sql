-- maintained_revenue_totals: restated in plain SQL over the raw tables.
WITH sales AS (
    SELECT * FROM product_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC, batch_id DESC) = 1
)
SELECT region, year, date_trunc('month', sale_date)::DATE AS month, CAST(sum(revenue_usd) AS DECIMAL(38, 2)) AS revenue, count(*) AS n_sales
FROM sales
GROUP BY ALL
