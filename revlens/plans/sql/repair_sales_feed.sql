-- repair_sales_feed: restated in plain SQL over the raw tables.
WITH sales AS (
    SELECT * FROM product_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC, batch_id DESC) = 1
), spellings AS (
    SELECT DISTINCT ON (country_key) lower(trim(spelling)) AS country_key, country_name, region AS map_region
    FROM (SELECT unnest(list_prepend(country_name, coalesce(aliases, []))) AS spelling, country_name, region FROM country_map)
    ORDER BY country_key, country_name
), matched AS (
    SELECT s.*, c.sku AS c_sku, c.product_name AS c_name, c.category AS c_category, c.category_id AS c_id,
           coalesce(sp.country_name, m.country_name) AS m_country, CASE WHEN sp.country_name IS NULL THEN m.region ELSE sp.map_region END AS m_region,
           abs(revenue_usd) > abs(units_sold * unit_price_usd) AND abs(revenue_usd) <= 100 * abs(units_sold * unit_price_usd) AS in_cents
    FROM sales s LEFT JOIN product_catalog c ON lower(trim(s.sku)) = lower(trim(c.sku))
    LEFT JOIN spellings sp ON lower(trim(s.country)) = sp.country_key
    LEFT JOIN country_map m ON list_contains(string_split(s.store_code, '-'), m.iso2)
), fixed AS (
    SELECT * REPLACE (
        coalesce(c_sku, sku) AS sku, coalesce(c_name, product_name) AS product_name, coalesce(c_category, category) AS category,
        coalesce(c_id, category_id) AS category_id, coalesce(m_country, country) AS country, coalesce(m_region, region) AS region,
        coalesce(year(sale_date)::INT, year) AS year, coalesce('Q' || quarter(sale_date), quarter) AS quarter,
        CASE WHEN in_cents THEN round(revenue_usd * 0.01, 2)::DECIMAL(18, 2) ELSE revenue_usd END AS revenue_usd)
    FROM matched
)
SELECT f.* EXCLUDE (c_sku, c_name, c_category, c_id, m_country, m_region, in_cents),
       list_filter([CASE WHEN f.category IS DISTINCT FROM s.category THEN 'category' END,
                    CASE WHEN f.category_id IS DISTINCT FROM s.category_id THEN 'category_id' END,
                    CASE WHEN f.country IS DISTINCT FROM s.country THEN 'country' END,
                    CASE WHEN f.product_name IS DISTINCT FROM s.product_name THEN 'product_name' END,
                    CASE WHEN f.quarter IS DISTINCT FROM s.quarter THEN 'quarter' END,
                    CASE WHEN f.region IS DISTINCT FROM s.region THEN 'region' END,
                    CASE WHEN f.revenue_usd IS DISTINCT FROM s.revenue_usd THEN 'revenue_usd' END,
                    CASE WHEN f.sku IS DISTINCT FROM s.sku THEN 'sku' END,
                    CASE WHEN f.year IS DISTINCT FROM s.year THEN 'year' END], lambda x: x IS NOT NULL) AS repaired
FROM fixed f JOIN sales s USING (sale_id)
