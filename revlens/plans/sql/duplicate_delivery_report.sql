-- duplicate_delivery_report: restated in plain SQL over the raw tables.
SELECT sale_id, count(*) AS n_rows, count(DISTINCT batch_id) AS n_batches,
       (count(DISTINCT revenue_usd) + max(CASE WHEN revenue_usd IS NULL THEN 1 ELSE 0 END)) > 1 AS revenue_changed
FROM product_sales
GROUP BY sale_id
HAVING count(*) > 1
