-- product_revenue_pareto: restated over the raw feed, latest delivered version of each sale.
WITH sales AS (
    SELECT * FROM product_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC, batch_id DESC) = 1
), totals AS (
    SELECT product_name, CAST(sum(revenue_usd) AS DECIMAL(38, 2)) AS revenue FROM sales GROUP BY product_name HAVING sum(revenue_usd) IS NOT NULL
), ran AS (
    SELECT product_name, revenue,
           CAST(row_number() OVER (ORDER BY revenue DESC, product_name ASC NULLS LAST) AS INTEGER) AS position,
           CAST(sum(revenue) OVER (ORDER BY revenue DESC, product_name ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38, 2)) AS cumulative,
           sum(revenue) OVER () AS grand_total
    FROM totals
)
SELECT product_name, revenue, position, cumulative,
       CAST(cumulative AS DOUBLE) / nullif(CAST(grand_total AS DOUBLE), 0) AS cumulative_share,
       (cumulative - revenue) < grand_total * 0.8 AS head
FROM ran
