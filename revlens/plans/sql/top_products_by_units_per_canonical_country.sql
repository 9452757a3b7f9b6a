-- top_products_by_units_per_canonical_country: restated in plain SQL over the raw tables.
WITH sales AS (
    SELECT * FROM product_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC, batch_id DESC) = 1
), spellings AS (
    SELECT DISTINCT ON (country_key) lower(trim(spelling)) AS country_key, country_name, region AS map_region
    FROM (SELECT unnest(list_prepend(country_name, coalesce(aliases, []))) AS spelling, country_name, region FROM country_map)
    ORDER BY country_key, country_name
)
SELECT country_name, product_name, units, revenue
FROM (
    SELECT sp.country_name, s.product_name, CAST(sum(s.units_sold) AS BIGINT) AS units,
           CAST(sum(s.revenue_usd) AS DECIMAL(38, 2)) AS revenue,
           rank() OVER (PARTITION BY sp.country_name ORDER BY sum(s.units_sold) DESC NULLS FIRST) AS rnk
    FROM sales s LEFT JOIN spellings sp ON lower(trim(s.country)) = sp.country_key
    GROUP BY sp.country_name, s.product_name
)
WHERE rnk <= 3
ORDER BY country_name, units DESC NULLS FIRST, product_name
