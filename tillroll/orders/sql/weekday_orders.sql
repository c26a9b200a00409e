SELECT dayname(order_time) AS day_of_week, count(DISTINCT order_id) AS order_count
FROM customer_orders
GROUP BY ALL
