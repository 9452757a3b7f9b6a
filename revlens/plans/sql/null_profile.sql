-- null_profile: restated in plain SQL over the raw tables.
SELECT column_name, n_rows, n_null FROM (
    SELECT 'sale_id' AS column_name, count(*) AS n_rows, count(*) - count(sale_id) AS n_null FROM product_sales
UNION ALL
    SELECT 'batch_id' AS column_name, count(*) AS n_rows, count(*) - count(batch_id) AS n_null FROM product_sales
UNION ALL
    SELECT 'ingested_at' AS column_name, count(*) AS n_rows, count(*) - count(ingested_at) AS n_null FROM product_sales
UNION ALL
    SELECT 'order_ref' AS column_name, count(*) AS n_rows, count(*) - count(order_ref) AS n_null FROM product_sales
UNION ALL
    SELECT 'store_code' AS column_name, count(*) AS n_rows, count(*) - count(store_code) AS n_null FROM product_sales
UNION ALL
    SELECT 'customer_ref' AS column_name, count(*) AS n_rows, count(*) - count(customer_ref) AS n_null FROM product_sales
UNION ALL
    SELECT 'sale_date' AS column_name, count(*) AS n_rows, count(*) - count(sale_date) AS n_null FROM product_sales
UNION ALL
    SELECT 'year' AS column_name, count(*) AS n_rows, count(*) - count(year) AS n_null FROM product_sales
UNION ALL
    SELECT 'quarter' AS column_name, count(*) AS n_rows, count(*) - count(quarter) AS n_null FROM product_sales
UNION ALL
    SELECT 'region' AS column_name, count(*) AS n_rows, count(*) - count(region) AS n_null FROM product_sales
UNION ALL
    SELECT 'country' AS column_name, count(*) AS n_rows, count(*) - count(country) AS n_null FROM product_sales
UNION ALL
    SELECT 'sku' AS column_name, count(*) AS n_rows, count(*) - count(sku) AS n_null FROM product_sales
UNION ALL
    SELECT 'product_name' AS column_name, count(*) AS n_rows, count(*) - count(product_name) AS n_null FROM product_sales
UNION ALL
    SELECT 'category' AS column_name, count(*) AS n_rows, count(*) - count(category) AS n_null FROM product_sales
UNION ALL
    SELECT 'category_id' AS column_name, count(*) AS n_rows, count(*) - count(category_id) AS n_null FROM product_sales
UNION ALL
    SELECT 'units_sold' AS column_name, count(*) AS n_rows, count(*) - count(units_sold) AS n_null FROM product_sales
UNION ALL
    SELECT 'unit_price_usd' AS column_name, count(*) AS n_rows, count(*) - count(unit_price_usd) AS n_null FROM product_sales
UNION ALL
    SELECT 'revenue_usd' AS column_name, count(*) AS n_rows, count(*) - count(revenue_usd) AS n_null FROM product_sales
UNION ALL
    SELECT 'remarks' AS column_name, count(*) AS n_rows, count(*) - count(remarks) AS n_null FROM product_sales
)
