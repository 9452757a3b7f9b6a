-- filtered_region_product_revenue: restated over the raw feed, latest delivered version of each sale.
WITH sales AS (
    SELECT * FROM product_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC, batch_id DESC) = 1
)
SELECT region, product_name, CAST(sum(revenue_usd) AS DECIMAL(38, 2)) AS revenue
FROM sales
WHERE region IN ('Europe', 'Asia Pacific')
  AND product_name IN ('Nimbus Phone 15', 'Nimbus Pad Air (N1)')
  AND year IN (2023, 2024)
GROUP BY region, product_name
ORDER BY revenue DESC NULLS FIRST, region, product_name
