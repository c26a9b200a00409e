WITH counts AS (
    SELECT customer_id, count(DISTINCT order_id) AS deliveries,
           count(*) FILTER (has_exclusions OR has_extras) AS at_least_one_change,
           count(*) - at_least_one_change AS no_changes
    FROM delivered_lines
    GROUP BY customer_id
), usual AS (
    SELECT customer_id, pizza_id
    FROM delivered_lines
    WHERE pizza_id IS NOT NULL
    GROUP BY customer_id, pizza_id
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, pizza_id) = 1
), trips AS (
    SELECT customer_id, (sum(km) * 1000000)::BIGINT AS n, nullif(count(km), 0) AS d
    FROM (SELECT DISTINCT customer_id, order_id, km FROM delivered_lines)
    GROUP BY customer_id
)
SELECT counts.*, pizza_id AS usual_pizza_id,
       ((2 * n + sign(n) * d) // (2 * d) * 0.000001)::DECIMAL(9, 6) AS avg_distance
FROM counts
JOIN trips ON trips.customer_id IS NOT DISTINCT FROM counts.customer_id
LEFT JOIN usual ON usual.customer_id IS NOT DISTINCT FROM counts.customer_id
