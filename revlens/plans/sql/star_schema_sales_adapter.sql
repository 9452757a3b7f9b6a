-- star_schema_sales_adapter: restated in plain SQL over the raw tables.
WITH star AS (
    SELECT CAST(o.o_orderdate AS DATE) AS sale_date,
           CAST(year(o.o_orderdate) AS INTEGER) AS year,
           'Q' || CAST(quarter(o.o_orderdate) AS VARCHAR) AS quarter,
           r.r_name AS region, n.n_name AS country, p.p_name AS product_name, p.p_type AS category,
           CAST(p.p_size AS INTEGER) AS category_id,
           CAST(round(CAST(l.l_extendedprice AS DECIMAL(12, 2)) * (1 - CAST(l.l_discount AS DECIMAL(3, 2))), 2) AS DECIMAL(18, 2)) AS revenue_usd
    FROM lineitem l
    JOIN orders o ON l.l_orderkey = o.o_orderkey
    JOIN customer c ON o.o_custkey = c.c_custkey
    JOIN nation n ON c.c_nationkey = n.n_nationkey
    JOIN region r ON n.n_regionkey = r.r_regionkey
    JOIN part p ON l.l_partkey = p.p_partkey
)
SELECT * FROM star
