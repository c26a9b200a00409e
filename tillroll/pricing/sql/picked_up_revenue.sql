SELECT sum(price)::BIGINT AS total_revenue
FROM customer_orders JOIN parsed_dispatches USING (order_id) JOIN priced_pizzas USING (pizza_id)
WHERE is_picked_up
