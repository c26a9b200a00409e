SELECT pizzas AS pizzas_in_order,
       ((2 * n + sign(n) * d) // (2 * d) * 0.01)::DECIMAL(18, 2) AS avg_prep_time
FROM (
    SELECT pizzas, sum(100 * wait)::BIGINT AS n, nullif(count(wait), 0) AS d
    FROM delivered_orders
    GROUP BY pizzas
)
