SELECT order_id, pizzas AS max_number
FROM delivered_orders
ORDER BY pizzas DESC, order_id
LIMIT 1
