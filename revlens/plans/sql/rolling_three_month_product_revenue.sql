-- rolling_three_month_product_revenue: restated over the raw feed, latest delivered version of each sale.
WITH sales AS (
    SELECT * FROM product_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC, batch_id DESC) = 1
)
SELECT a.product_name, a.month, a.revenue, CAST(sum(b.revenue) AS DECIMAL(38, 2)) AS rolling_3m
FROM (SELECT product_name, CAST(date_trunc('month', sale_date) AS DATE) AS month,
           CAST(coalesce(sum(revenue_usd), 0) AS DECIMAL(38, 2)) AS revenue
    FROM sales WHERE sale_date IS NOT NULL GROUP BY product_name, month) a
JOIN (SELECT product_name, CAST(date_trunc('month', sale_date) AS DATE) AS month,
           CAST(coalesce(sum(revenue_usd), 0) AS DECIMAL(38, 2)) AS revenue
    FROM sales WHERE sale_date IS NOT NULL GROUP BY product_name, month) b
  ON a.product_name IS NOT DISTINCT FROM b.product_name
 AND b.month BETWEEN CAST(a.month - INTERVAL 2 MONTH AS DATE) AND a.month
GROUP BY a.product_name, a.month, a.revenue
