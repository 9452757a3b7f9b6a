-- revenue_as_of_load_time: restated in plain SQL over the raw tables.
WITH loaded AS (
    SELECT * FROM product_sales WHERE ingested_at <= TIMESTAMPTZ '2024-01-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC, batch_id DESC) = 1
)
SELECT region, year, CAST(sum(revenue_usd) AS DECIMAL(38, 2)) AS revenue, count(*) AS n_sales
FROM loaded GROUP BY region, year
