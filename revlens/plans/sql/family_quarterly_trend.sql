-- family_quarterly_trend: restated over the raw feed, latest delivered version of each sale.
WITH sales AS (
    SELECT * FROM product_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC, batch_id DESC) = 1
)
SELECT product_name, CAST(sum(revenue_usd) AS DECIMAL(38, 2)) AS revenue, CAST(sign(sum(revenue_usd)) * ((2 * abs(CAST(sum(revenue_usd) * 100 AS HUGEINT)) + count(revenue_usd)) // (2 * count(revenue_usd))) AS DECIMAL(38, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS average, year, quarter
FROM sales
WHERE contains(product_name, 'Buds') AND year >= year(DATE '2024-12-31') - 2
GROUP BY product_name, year, quarter
ORDER BY revenue DESC NULLS FIRST, product_name, year, quarter
