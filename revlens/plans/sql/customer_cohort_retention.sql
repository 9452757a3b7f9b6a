-- customer_cohort_retention: restated in plain SQL over the raw tables.
WITH sales AS (
    SELECT * FROM product_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC, batch_id DESC) = 1
), known AS (
    SELECT customer_ref, date_trunc('quarter', sale_date)::DATE AS quarter, revenue_usd,
           date_trunc('quarter', min(sale_date) OVER (PARTITION BY customer_ref))::DATE AS cohort
    FROM sales WHERE customer_ref IS NOT NULL AND sale_date IS NOT NULL
), sizes AS (
    SELECT cohort, count(DISTINCT customer_ref) AS cohort_size FROM known GROUP BY cohort
)
SELECT cohort, date_diff('quarter', cohort, quarter)::INT AS quarters_since, count(DISTINCT customer_ref) AS customers,
       cohort_size, count(DISTINCT customer_ref) / cohort_size AS retention, CAST(sum(revenue_usd) AS DECIMAL(38, 2)) AS revenue
FROM known JOIN sizes USING (cohort)
GROUP BY cohort, quarter, cohort_size
