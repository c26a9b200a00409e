SELECT pizza_name, topping_name
FROM pizza_names
JOIN parsed_recipes USING (pizza_id)
JOIN pizza_toppings ON list_contains(recipe_ids, topping_id)
