-- late_arrivals_by_month: restated in plain SQL over the raw tables.
WITH firsts AS (
    SELECT sale_id, sale_date, CAST(ingested_at AS DATE) - sale_date AS delay_days
    FROM product_sales WHERE sale_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at ASC, batch_id ASC) = 1
)
SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, count(*) AS n_sales,
       count(*) FILTER (WHERE delay_days > 7) AS n_late, CAST(max(delay_days) AS INTEGER) AS max_delay_days
FROM firsts GROUP BY month
