-- latest_sale_versions: restated in plain SQL over the raw tables.
WITH sales AS (
    SELECT * FROM product_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC, batch_id DESC) = 1
)
SELECT sale_id, batch_id, ingested_at, order_ref, store_code, customer_ref, sale_date, year, quarter, region, country, sku, product_name, category, category_id, units_sold, unit_price_usd, revenue_usd, remarks FROM sales
