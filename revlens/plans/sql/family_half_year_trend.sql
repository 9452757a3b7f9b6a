-- family_half_year_trend: restated over the raw feed, latest delivered version of each sale.
WITH sales AS (
    SELECT * FROM product_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC, batch_id DESC) = 1
)
SELECT product_name, CAST(sum(revenue_usd) AS DECIMAL(38, 2)) AS revenue, CAST(sum(revenue_usd) AS DOUBLE) / count(revenue_usd) AS average, CASE WHEN quarter IN ('Q1', 'Q2') THEN 'H1' WHEN quarter IN ('Q3', 'Q4') THEN 'H2' END AS half_year, year
FROM sales
WHERE contains(product_name, 'Book') AND year IS NOT NULL
GROUP BY product_name, half_year, year
ORDER BY revenue DESC NULLS FIRST, product_name, year, half_year
