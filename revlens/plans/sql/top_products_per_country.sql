-- top_products_per_country: products that fewer than 3 others in their country are ahead of; a missing total counts as the greatest.
WITH sales AS (
    SELECT * FROM product_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC, batch_id DESC) = 1
), totals AS (
    SELECT country, product_name, CAST(sum(revenue_usd) AS DECIMAL(38, 2)) AS revenue, 1 AS counted
    FROM sales 
    GROUP BY ALL
)
SELECT own.country, own.product_name, own.revenue
FROM totals own
LEFT JOIN totals other
    ON other.country IS NOT DISTINCT FROM own.country AND (other.revenue > own.revenue OR (other.revenue IS NULL AND own.revenue IS NOT NULL))
GROUP BY ALL
HAVING count(other.counted) < 3
ORDER BY own.country, own.revenue DESC NULLS FIRST, own.product_name
