SELECT customer_id, ((2 * n + sign(n) * d) // (2 * d) * 0.000001)::DECIMAL(9, 6) AS avg_distance
FROM (
    SELECT customer_id, (sum(km) * 1000000)::BIGINT AS n, nullif(count(km), 0) AS d
    FROM (SELECT DISTINCT customer_id, order_id, km FROM delivered_lines)
    GROUP BY customer_id
)
