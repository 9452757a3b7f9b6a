-- top_family_product_per_region: products that fewer than 1 others in their region are ahead of; a missing total counts as the greatest.
WITH sales AS (
    SELECT * FROM product_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC, batch_id DESC) = 1
), totals AS (
    SELECT region, product_name, CAST(sum(revenue_usd) AS DECIMAL(38, 2)) AS revenue, 1 AS counted
    FROM sales WHERE contains(product_name, 'Phone')
    GROUP BY ALL
)
SELECT own.region, own.product_name, own.revenue
FROM totals own
LEFT JOIN totals other
    ON other.region IS NOT DISTINCT FROM own.region AND (other.revenue > own.revenue OR (other.revenue IS NULL AND own.revenue IS NOT NULL))
GROUP BY ALL
HAVING count(other.counted) < 1
ORDER BY own.region, own.revenue DESC NULLS FIRST, own.product_name
