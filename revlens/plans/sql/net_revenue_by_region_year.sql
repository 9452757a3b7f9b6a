-- net_revenue_by_region_year: restated in plain SQL over the raw tables.
WITH sales AS (
    SELECT * FROM product_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC, batch_id DESC) = 1
), winners AS (
    SELECT sale_id AS adj_sale, adjustment_id, kind, new_revenue_usd FROM sale_adjustments
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY adjusted_at DESC, adjustment_id DESC) = 1
)
SELECT s.region, s.year, CAST(sum(s.revenue_usd) AS DECIMAL(38, 2)) AS gross_revenue,
       CAST(sum(CASE WHEN w.kind = 'void' THEN NULL
                     WHEN w.adjustment_id IS NOT NULL THEN w.new_revenue_usd
                     ELSE s.revenue_usd END) AS DECIMAL(38, 2)) AS net_revenue
FROM sales s LEFT JOIN winners w ON s.sale_id = w.adj_sale
GROUP BY s.region, s.year
