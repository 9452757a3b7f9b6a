-- return_rate_by_product: restated over the raw feed, latest delivered version of each sale.
WITH sales AS (
    SELECT * FROM product_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC, batch_id DESC) = 1
)
SELECT product_name, count(units_sold) AS n_lines,
       count(*) FILTER (WHERE units_sold < 0) AS n_returns,
       CAST(count(*) FILTER (WHERE units_sold < 0) AS DOUBLE) / nullif(count(units_sold), 0) AS return_rate,
       CAST(coalesce(sum(revenue_usd) FILTER (WHERE units_sold < 0), 0) AS DECIMAL(38, 2)) AS returned_revenue
FROM sales GROUP BY product_name
