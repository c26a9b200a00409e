WITH changes AS (
    SELECT order_id, unnest(extra_ids) AS topping_id, true AS added FROM parsed_lines
    UNION ALL
    SELECT order_id, unnest(exclusion_ids), false FROM parsed_lines
)
SELECT topping_id, topping_name,
       (SELECT count(*) FROM parsed_recipes WHERE list_contains(recipe_ids, topping_id))
           AS recipe_count,
       count(*) FILTER (added) AS times_added, count(*) FILTER (NOT added) AS times_excluded,
       count(DISTINCT order_id) AS orders_changed
FROM pizza_toppings LEFT JOIN changes USING (topping_id)
GROUP BY topping_id, topping_name
