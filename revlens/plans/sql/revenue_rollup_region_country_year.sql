-- revenue_rollup_region_country_year: restated over the raw feed, latest delivered version of each sale.
WITH sales AS (
    SELECT * FROM product_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC, batch_id DESC) = 1
)
SELECT CASE grouping(region, country, year)
           WHEN 0 THEN 'detail' WHEN 1 THEN 'country' WHEN 3 THEN 'region' ELSE 'total' END AS level,
       region, country, CAST(year AS INTEGER) AS year, CAST(sum(revenue_usd) AS DECIMAL(38, 2)) AS revenue, count(*) AS n_sales
FROM sales GROUP BY ROLLUP (region, country, year)
