-- ingest_sales_feed: restated in plain SQL over the raw tables.
WITH sales AS (
    SELECT * FROM product_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC, batch_id DESC) = 1
), spellings AS (
    SELECT DISTINCT ON (country_key) lower(trim(spelling)) AS country_key, country_name, region AS map_region
    FROM (SELECT unnest(list_prepend(country_name, coalesce(aliases, []))) AS spelling, country_name, region FROM country_map)
    ORDER BY country_key, country_name
),
good AS (
    SELECT s.sale_id, s.batch_id, s.ingested_at, s.order_ref, s.store_code, s.customer_ref, s.sale_date,
           CAST(year(s.sale_date) AS INTEGER) AS year, 'Q' || CAST(quarter(s.sale_date) AS VARCHAR) AS quarter,
           sp.map_region AS region, sp.country_name AS country, s.sku, s.product_name, s.category, s.category_id,
           s.units_sold, s.unit_price_usd, s.revenue_usd, s.remarks
    FROM sales s
    JOIN spellings sp ON lower(trim(s.country)) = sp.country_key
    WHERE s.sale_date IS NOT NULL AND s.revenue_usd IS NOT NULL
      AND s.sku IN (SELECT sku FROM product_catalog)
)
SELECT * FROM good
