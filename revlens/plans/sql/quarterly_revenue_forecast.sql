-- quarterly_revenue_forecast: restated over the raw feed, latest delivered version of each sale.
WITH sales AS (
    SELECT * FROM product_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC, batch_id DESC) = 1
), idx AS (
    SELECT region, revenue_usd,
           (year(sale_date) - 2022) * 4 + quarter(sale_date) AS i
    FROM sales WHERE sale_date IS NOT NULL
), sums AS (
    SELECT region,
           CAST(coalesce(sum(revenue_usd) FILTER (WHERE i BETWEEN 1 AND 12), 0) AS DOUBLE) AS sy,
           CAST(coalesce(sum(revenue_usd * i) FILTER (WHERE i BETWEEN 1 AND 12), 0) AS DOUBLE) AS sxy
    FROM idx GROUP BY region
), fit AS (
    SELECT region, (sxy - 6.5 * sy) / 143.0 AS slope, sy FROM sums
)
SELECT region, slope, sy / 12.0 - slope * 6.5 AS intercept, sy / 12.0 - slope * 6.5 + slope * 13.0 AS forecast
FROM fit
