-- standardized_revenue_by_region_year: restated in plain SQL over the raw tables.
WITH sales AS (
    SELECT * FROM product_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC, batch_id DESC) = 1
), spellings AS (
    SELECT DISTINCT ON (country_key) lower(trim(spelling)) AS country_key, country_name, region AS map_region
    FROM (SELECT unnest(list_prepend(country_name, coalesce(aliases, []))) AS spelling, country_name, region FROM country_map)
    ORDER BY country_key, country_name
)
SELECT sp.map_region AS region, CAST(year(s.sale_date) AS INTEGER) AS year,
       CAST(sum(s.revenue_usd) AS DECIMAL(38, 2)) AS revenue, count(*) AS n_sales
FROM sales s
JOIN spellings sp ON lower(trim(s.country)) = sp.country_key
WHERE s.sale_date IS NOT NULL AND s.revenue_usd IS NOT NULL
  AND s.sku IN (SELECT sku FROM product_catalog)
GROUP BY 1, 2
ORDER BY revenue DESC NULLS FIRST, region, year
