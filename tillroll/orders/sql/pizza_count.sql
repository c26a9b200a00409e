SELECT count(*) AS total_pizzas FROM customer_orders
