-- bottom_products_per_category: products that fewer than 3 others in their category are ahead of; a missing total counts as the greatest.
WITH sales AS (
    SELECT * FROM product_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC, batch_id DESC) = 1
), totals AS (
    SELECT category, product_name, CAST(sum(revenue_usd) AS DECIMAL(38, 2)) AS revenue, 1 AS counted
    FROM sales 
    GROUP BY ALL
)
SELECT own.category, own.product_name, own.revenue
FROM totals own
LEFT JOIN totals other
    ON other.category IS NOT DISTINCT FROM own.category AND (other.revenue < own.revenue OR (own.revenue IS NULL AND other.revenue IS NOT NULL))
GROUP BY ALL
HAVING count(other.counted) < 3
ORDER BY own.category, own.revenue ASC NULLS LAST, own.product_name
