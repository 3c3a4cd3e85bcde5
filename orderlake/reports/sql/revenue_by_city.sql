-- Orders and untaxed revenue per city, best city first. Money is summed exactly and rounded once.
WITH cities AS (
    SELECT city, count(*) AS total_orders, sum(CAST(amount AS DECIMAL(18, 6))) AS revenue
    FROM silver_orders_clean
    GROUP BY city
)
SELECT city,
       total_orders,
       CAST(bround(revenue, 2) AS DOUBLE) AS total_revenue,
       CAST(bround(revenue / total_orders, 2) AS DOUBLE) AS avg_order_value
FROM cities
ORDER BY total_revenue DESC, city;
