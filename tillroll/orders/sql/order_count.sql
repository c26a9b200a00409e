SELECT count(DISTINCT order_id) AS no_of_unique_order FROM customer_orders
