SELECT date_trunc('hour', order_time) AS hour_start, count(*) AS pizzas,
       count(DISTINCT order_id) AS order_count
FROM customer_orders
WHERE order_time IS NOT NULL
GROUP BY hour_start
