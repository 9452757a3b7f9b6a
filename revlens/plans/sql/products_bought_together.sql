-- products_bought_together: restated in plain SQL over the raw tables.
WITH sales AS (
    SELECT * FROM product_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC, batch_id DESC) = 1
), held AS (
    SELECT DISTINCT s.order_ref, c.product_name AS product FROM sales s JOIN product_catalog c ON s.sku = c.sku
    WHERE coalesce(s.units_sold, 0) >= 0
), counts AS (
    SELECT product, count(*) AS orders FROM held GROUP BY product
), every AS (
    SELECT count(DISTINCT order_ref) AS n FROM held
)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS orders_together, any_value(ca.orders) AS orders_a,
       any_value(cb.orders) AS orders_b, count(*) / any_value(n) AS support,
       count(*) * any_value(n) / (any_value(ca.orders) * any_value(cb.orders)) AS lift
FROM held a JOIN held b ON a.order_ref = b.order_ref AND a.product < b.product
JOIN counts ca ON ca.product = a.product JOIN counts cb ON cb.product = b.product, every
GROUP BY a.product, b.product
