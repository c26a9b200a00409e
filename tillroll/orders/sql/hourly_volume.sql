SELECT hour(order_time)::INTEGER AS hour_of_day, count(pizza_id) AS pizza_count
FROM customer_orders
GROUP BY ALL
