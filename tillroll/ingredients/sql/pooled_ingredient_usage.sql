WITH lines AS (
    SELECT recipe_ids, extra_ids,
           flatten(list(exclusion_ids) OVER (PARTITION BY order_id)) AS struck
    FROM parsed_lines
    JOIN parsed_dispatches USING (order_id)
    LEFT JOIN parsed_recipes USING (pizza_id)
    WHERE is_picked_up
), used AS (
    SELECT unnest(list_concat(
               [id FOR id IN recipe_ids IF NOT list_contains(struck, id)], extra_ids
           )) AS topping_id
    FROM lines
)
SELECT topping_name, count(*) AS total_count
FROM used JOIN pizza_toppings USING (topping_id)
GROUP BY topping_id, topping_name
