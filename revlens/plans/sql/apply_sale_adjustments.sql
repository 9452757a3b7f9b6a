-- apply_sale_adjustments: restated in plain SQL over the raw tables.
WITH sales AS (
    SELECT * FROM product_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC, batch_id DESC) = 1
), winners AS (
    SELECT sale_id AS adj_sale, adjustment_id, kind, new_revenue_usd FROM sale_adjustments
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY adjusted_at DESC, adjustment_id DESC) = 1
)
SELECT s.sale_id, s.revenue_usd AS original_revenue_usd,
       CASE WHEN w.adjustment_id IS NULL THEN s.revenue_usd ELSE w.new_revenue_usd END AS revenue_usd,
       w.adjustment_id
FROM sales s LEFT JOIN winners w ON s.sale_id = w.adj_sale
WHERE w.kind IS NULL OR w.kind <> 'void'
