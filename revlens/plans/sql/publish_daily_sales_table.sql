-- publish_daily_sales_table: restated in plain SQL over the raw tables.
WITH sales AS (
    SELECT * FROM product_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC, batch_id DESC) = 1
), winners AS (
    SELECT sale_id AS adj_sale, adjustment_id, kind, new_revenue_usd FROM sale_adjustments
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY adjusted_at DESC, adjustment_id DESC) = 1
), spellings AS (
    SELECT DISTINCT ON (country_key) lower(trim(spelling)) AS country_key, country_name, region AS map_region
    FROM (SELECT unnest(list_prepend(country_name, coalesce(aliases, []))) AS spelling, country_name, region FROM country_map)
    ORDER BY country_key, country_name
)
SELECT s.sale_date, sp.map_region AS region, sp.country_name, c.product_name,
       CAST(sum(CASE WHEN w.adjustment_id IS NULL THEN s.revenue_usd ELSE w.new_revenue_usd END) AS DECIMAL(38, 2)) AS revenue,
       count(*) AS n_sales
FROM sales s LEFT JOIN winners w ON s.sale_id = w.adj_sale LEFT JOIN spellings sp ON lower(trim(s.country)) = sp.country_key
LEFT JOIN product_catalog c ON s.sku = c.sku
WHERE w.kind IS DISTINCT FROM 'void'
GROUP BY ALL
