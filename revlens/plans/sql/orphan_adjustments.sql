-- orphan_adjustments: restated in plain SQL over the raw tables.
SELECT adjustment_id, sale_id, adjusted_at, kind
FROM sale_adjustments a
WHERE NOT EXISTS (SELECT 1 FROM product_sales p WHERE p.sale_id = a.sale_id)
