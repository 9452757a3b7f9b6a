-- product_rank_change_yoy: restated over the raw feed, latest delivered version of each sale.
WITH sales AS (
    SELECT * FROM product_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC, batch_id DESC) = 1
), ranked AS (
    SELECT CAST(year AS INTEGER) AS year, product_name, CAST(sum(revenue_usd) AS DECIMAL(38, 2)) AS revenue,
           CAST(rank() OVER (PARTITION BY year ORDER BY sum(revenue_usd) DESC NULLS FIRST) AS INTEGER) AS rank
    FROM sales WHERE year IS NOT NULL GROUP BY year, product_name
)
SELECT a.year, a.product_name, a.revenue, a.rank, b.rank AS prior_rank, CAST(b.rank - a.rank AS INTEGER) AS rank_change
FROM ranked a LEFT JOIN ranked b
  ON a.product_name IS NOT DISTINCT FROM b.product_name AND b.year = a.year - 1
