-- sales_row_validation: restated in plain SQL over the raw tables.
WITH spellings AS (
    SELECT DISTINCT ON (country_key) lower(trim(spelling)) AS country_key, country_name, region AS map_region
    FROM (SELECT unnest(list_prepend(country_name, coalesce(aliases, []))) AS spelling, country_name, region FROM country_map)
    ORDER BY country_key, country_name
),
rows AS (
    SELECT DISTINCT p.sale_id, p.batch_id, p.sale_date, p.year, p.quarter, p.region, p.country, p.sku,
           p.category_id, p.units_sold, p.unit_price_usd, p.revenue_usd,
           s.country_name AS map_name, s.map_region,
           c.sku AS catalog_sku, k.category_id AS code
    FROM product_sales p
    LEFT JOIN spellings s ON lower(trim(p.country)) = s.country_key
    LEFT JOIN (SELECT DISTINCT sku FROM product_catalog) c ON p.sku = c.sku
    LEFT JOIN (SELECT DISTINCT category_id FROM category_codes) k ON p.category_id = k.category_id
),
flags AS (
    SELECT sale_id, batch_id, [
        CASE WHEN sale_date IS NULL THEN 'missing_date' END,
        CASE WHEN revenue_usd IS NULL THEN 'missing_revenue' END,
        CASE WHEN sku IS NULL THEN 'missing_sku' END,
        CASE WHEN sku IS NOT NULL AND catalog_sku IS NULL THEN 'unknown_sku' END,
        CASE WHEN (year IS NULL) <> (sale_date IS NULL) OR year <> year(sale_date) THEN 'year_mismatch' END,
        CASE WHEN (quarter IS NULL) <> (sale_date IS NULL) OR quarter <> 'Q' || CAST(quarter(sale_date) AS VARCHAR) THEN 'quarter_mismatch' END,
        CASE WHEN map_name IS NULL THEN 'unknown_country' END,
        CASE WHEN map_name IS NOT NULL AND region IS DISTINCT FROM map_region THEN 'region_mismatch' END,
        CASE WHEN category_id IS NULL OR code IS NULL THEN 'unknown_category' END,
        CASE WHEN units_sold IS NULL OR units_sold = 0 THEN 'bad_units' END,
        CASE WHEN abs(revenue_usd) > abs(units_sold) * unit_price_usd THEN 'revenue_over_gross' END
    ] AS rules
    FROM rows
)
SELECT DISTINCT sale_id, batch_id, rule
FROM (SELECT sale_id, batch_id, unnest(rules) AS rule FROM flags)
WHERE rule IS NOT NULL
