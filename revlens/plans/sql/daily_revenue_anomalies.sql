-- daily_revenue_anomalies: restated over the raw feed, latest delivered version of each sale.
WITH sales AS (
    SELECT * FROM product_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC, batch_id DESC) = 1
), daily AS (
    SELECT region, sale_date, sum(revenue_usd) AS revenue FROM sales WHERE sale_date IS NOT NULL GROUP BY region, sale_date
), span AS (
    SELECT region, min(sale_date) AS first_day, max(sale_date) AS last_day FROM daily GROUP BY region
), calendar AS (
    SELECT region, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS sale_date FROM span
), series AS (
    SELECT c.region, c.sale_date, coalesce(CAST(d.revenue AS DOUBLE), 0.0) AS revenue
    FROM calendar c LEFT JOIN daily d ON c.region IS NOT DISTINCT FROM d.region AND c.sale_date = d.sale_date
), scored AS (
    SELECT region, sale_date, revenue,
           count(*) OVER w AS n,
           avg(revenue) OVER w AS baseline_mean,
           stddev_pop(revenue) OVER w AS baseline_std
    FROM series
    WINDOW w AS (PARTITION BY region ORDER BY sale_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT region, sale_date, revenue, baseline_mean, baseline_std
FROM scored
WHERE n = 28 AND baseline_std > 0 AND abs(revenue - baseline_mean) > 3 * baseline_std
