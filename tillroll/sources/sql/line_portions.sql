SELECT order_id, order_time,
       unnest(list_concat(
           [id FOR id IN recipe_ids IF NOT list_contains(exclusion_ids, id)], extra_ids
       )) AS topping_id
FROM parsed_lines LEFT JOIN parsed_recipes USING (pizza_id)
