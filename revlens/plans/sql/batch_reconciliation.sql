-- batch_reconciliation: restated in plain SQL over the raw tables.
WITH received AS (
    SELECT batch_id, count(*) AS actual_rows, count(DISTINCT sale_id) AS distinct_sales
    FROM product_sales GROUP BY batch_id
)
SELECT coalesce(b.batch_id, r.batch_id) AS batch_id, b.source_system, b.declared_rows,
       coalesce(r.actual_rows, 0) AS actual_rows, coalesce(r.distinct_sales, 0) AS distinct_sales,
       CASE WHEN b.batch_id IS NULL THEN 'undeclared'
            WHEN coalesce(r.actual_rows, 0) = b.declared_rows THEN 'match'
            WHEN coalesce(r.actual_rows, 0) < b.declared_rows THEN 'short'
            ELSE 'over' END AS status
FROM feed_batches b FULL OUTER JOIN received r ON b.batch_id = r.batch_id
