SELECT topping_name, count(*) AS total_count
FROM line_portions JOIN parsed_dispatches USING (order_id) JOIN pizza_toppings USING (topping_id)
WHERE is_delivered
GROUP BY topping_id, topping_name
