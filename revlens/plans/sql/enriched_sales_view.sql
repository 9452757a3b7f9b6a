-- enriched_sales_view: restated in plain SQL over the raw tables.
WITH sales AS (
    SELECT * FROM product_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC, batch_id DESC) = 1
), spellings AS (
    SELECT DISTINCT ON (country_key) lower(trim(spelling)) AS country_key, country_name, region AS map_region
    FROM (SELECT unnest(list_prepend(country_name, coalesce(aliases, []))) AS spelling, country_name, region FROM country_map)
    ORDER BY country_key, country_name
)
SELECT s.sale_id, s.sale_date, s.year, s.quarter, s.region, sp.map_region, s.country, sp.country_name,
       s.sku, s.product_name, c.product_name AS canonical_name, c.family, s.category, s.category_id,
       k.category_name AS category_label, s.units_sold, s.revenue_usd
FROM sales s
LEFT JOIN spellings sp ON lower(trim(s.country)) = sp.country_key
LEFT JOIN product_catalog c ON s.sku = c.sku
LEFT JOIN category_codes k ON s.category_id = k.category_id
