-- market_gaps_by_family: restated in plain SQL over the raw tables.
WITH sales AS (
    SELECT * FROM product_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC, batch_id DESC) = 1
), spellings AS (
    SELECT DISTINCT ON (country_key) lower(trim(spelling)) AS country_key, country_name, region AS map_region
    FROM (SELECT unnest(list_prepend(country_name, coalesce(aliases, []))) AS spelling, country_name, region FROM country_map)
    ORDER BY country_key, country_name
), known AS (
    SELECT country_name, family, coalesce(revenue_usd, 0) AS revenue
    FROM sales s JOIN spellings ON lower(trim(s.country)) = country_key JOIN product_catalog c ON s.sku = c.sku
    WHERE s.year = 2024
), grid AS (
    SELECT country_name, family, (SELECT coalesce(sum(revenue), 0) FROM known k WHERE k.country_name = a.country_name AND k.family = b.family) AS revenue,
           (SELECT sum(revenue) FROM known k WHERE k.country_name = a.country_name)::DOUBLE
           * (SELECT sum(revenue) FROM known k WHERE k.family = b.family)::DOUBLE
           / nullif((SELECT sum(revenue) FROM known), 0)::DOUBLE AS expected_revenue
    FROM (SELECT DISTINCT country_name FROM known) a, (SELECT DISTINCT family FROM known) b
)
SELECT country_name, family, CAST(revenue AS DECIMAL(38, 2)) AS revenue, expected_revenue,
       revenue::DOUBLE / nullif(expected_revenue, 0) AS attainment
FROM grid
