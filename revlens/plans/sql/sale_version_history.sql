-- sale_version_history: restated in plain SQL over the raw tables.
WITH moments AS (
    SELECT sale_id, ingested_at AS moment FROM product_sales UNION SELECT sale_id, adjusted_at FROM sale_adjustments
), periods AS (
    SELECT sale_id, moment, lead(moment) OVER (PARTITION BY sale_id ORDER BY moment) AS until FROM moments
), delivered AS (
    SELECT p.sale_id, p.moment, p.until, s.* EXCLUDE (sale_id) FROM periods p JOIN product_sales s ON p.sale_id = s.sale_id AND s.ingested_at <= p.moment
    QUALIFY row_number() OVER (PARTITION BY p.sale_id, p.moment ORDER BY s.ingested_at DESC, s.batch_id DESC) = 1
), held AS (
    SELECT d.*, a.adjustment_id, a.kind, a.new_revenue_usd
    FROM delivered d LEFT JOIN sale_adjustments a ON d.sale_id = a.sale_id AND a.adjusted_at <= d.moment
    QUALIFY row_number() OVER (PARTITION BY d.sale_id, d.moment ORDER BY a.adjusted_at DESC NULLS LAST, a.adjustment_id DESC) = 1
)
SELECT sale_id, moment AS valid_from, until AS valid_to, batch_id, adjustment_id, sale_date, year, quarter, region, country, sku,
       product_name, category, units_sold, CASE WHEN adjustment_id IS NULL THEN revenue_usd ELSE new_revenue_usd END AS revenue_usd
FROM held WHERE kind IS DISTINCT FROM 'void'
