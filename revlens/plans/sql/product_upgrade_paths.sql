-- product_upgrade_paths: restated in plain SQL over the raw tables.
WITH sales AS (
    SELECT * FROM product_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC, batch_id DESC) = 1
), owned AS (
    SELECT s.customer_ref, c.family, c.product_name AS product, min(s.sale_date) AS since
    FROM sales s JOIN product_catalog c ON s.sku = c.sku
    WHERE s.customer_ref IS NOT NULL AND s.sale_date IS NOT NULL AND coalesce(s.units_sold, 0) >= 0
    GROUP BY ALL
), owners AS (
    SELECT family, product, count(*) AS owners FROM owned GROUP BY ALL
)
SELECT a.family, a.product AS from_product, b.product AS to_product, count(*) AS customers, any_value(o.owners) AS owners,
       count(*) / any_value(o.owners) AS share, avg(b.since - a.since) AS avg_days
FROM owned a JOIN owned b ON a.customer_ref = b.customer_ref AND a.family = b.family AND b.since > a.since
JOIN owners o ON o.family = a.family AND o.product = a.product
WHERE NOT EXISTS (SELECT 1 FROM owned c WHERE c.customer_ref = a.customer_ref AND c.family = a.family
                  AND c.since > a.since AND c.since < b.since)
GROUP BY a.family, a.product, b.product
