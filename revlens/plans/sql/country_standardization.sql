-- country_standardization: restated in plain SQL over the raw tables.
WITH sales AS (
    SELECT * FROM product_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC, batch_id DESC) = 1
), spellings AS (
    SELECT DISTINCT ON (country_key) lower(trim(spelling)) AS country_key, country_name, region AS map_region
    FROM (SELECT unnest(list_prepend(country_name, coalesce(aliases, []))) AS spelling, country_name, region FROM country_map)
    ORDER BY country_key, country_name
)
SELECT c.country, s.country_name, s.map_region AS region, c.n_sales
FROM (SELECT country, count(*) AS n_sales FROM sales GROUP BY country) c
LEFT JOIN spellings s ON lower(trim(c.country)) = s.country_key
