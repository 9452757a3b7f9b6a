-- growth_price_volume_mix: restated in plain SQL over the raw tables.
WITH sales AS (
    SELECT * FROM product_sales
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY ingested_at DESC, batch_id DESC) = 1
), years AS (
    SELECT region, year, sku, coalesce(sum(revenue_usd), 0) AS revenue, coalesce(sum(units_sold), 0)::BIGINT AS units
    FROM sales WHERE year IS NOT NULL GROUP BY ALL
), pairs AS (
    SELECT coalesce(a.region, b.region) AS region, coalesce(a.year, b.year + 1) AS year, coalesce(a.sku, b.sku) AS sku,
           coalesce(a.revenue, 0) AS revenue, coalesce(b.revenue, 0) AS prior_revenue,
           coalesce(a.units, 0) AS units, coalesce(b.units, 0) AS prior_units
    FROM years a FULL JOIN years b ON a.region IS NOT DISTINCT FROM b.region AND a.year = b.year + 1 AND a.sku IS NOT DISTINCT FROM b.sku
), wanted AS (
    SELECT p.*, units > 0 AND prior_units > 0 AS stays FROM pairs p
    WHERE EXISTS (SELECT 1 FROM years y WHERE y.region IS NOT DISTINCT FROM p.region AND y.year = p.year)
      AND EXISTS (SELECT 1 FROM years y WHERE y.region IS NOT DISTINCT FROM p.region AND y.year = p.year - 1)
), parts AS (
    SELECT *, revenue - prior_revenue AS growth, sum(units) FILTER (stays) OVER w AS u, sum(prior_units) FILTER (stays) OVER w AS v
    FROM wanted WINDOW w AS (PARTITION BY region, year)
), exact AS (
    -- Cents times units are whole numbers, so that halves of a cent are told exactly.
    SELECT *, (revenue * 100)::HUGEINT * prior_units - (prior_revenue * 100)::HUGEINT * units AS price_sum,
           (prior_revenue * 100)::HUGEINT * (u - v) AS volume_sum
    FROM parts
), effects AS (
    SELECT *, CASE WHEN stays THEN sign(price_sum) * ((2 * abs(price_sum) + prior_units) // (2 * prior_units))::DECIMAL(30, 0) / 100 ELSE 0 END::DECIMAL(38, 2) AS price_effect,
           CASE WHEN stays THEN sign(volume_sum) * ((2 * abs(volume_sum) + v) // (2 * v))::DECIMAL(30, 0) / 100 ELSE 0 END::DECIMAL(38, 2) AS volume_effect
    FROM exact
)
SELECT region, year, sku, revenue::DECIMAL(38, 2) AS revenue, prior_revenue::DECIMAL(38, 2) AS prior_revenue, units, prior_units,
       growth::DECIMAL(38, 2) AS growth, price_effect, volume_effect,
       CASE WHEN stays THEN growth - price_effect - volume_effect ELSE 0 END::DECIMAL(38, 2) AS mix_effect,
       CASE WHEN stays THEN 0 ELSE growth END::DECIMAL(38, 2) AS range_effect
FROM effects
