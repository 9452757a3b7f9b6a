-- incremental_batch_load: restated in plain SQL over the raw tables.
SELECT p.sale_id, p.batch_id, p.ingested_at, p.order_ref, p.store_code, p.customer_ref, p.sale_date,
       p.year, p.quarter, p.region, p.country, p.sku, p.product_name, p.category, p.category_id,
       p.units_sold, p.unit_price_usd, p.revenue_usd, p.remarks
FROM product_sales p JOIN feed_batches b ON p.batch_id = b.batch_id
QUALIFY row_number() OVER (PARTITION BY p.sale_id ORDER BY b.delivered_at DESC, b.batch_id DESC) = 1
