WITH lines AS (
    SELECT *
    FROM parsed_lines JOIN pizza_names USING (pizza_id) JOIN parsed_recipes USING (pizza_id)
), pooled AS (
    SELECT order_id, unnest(flatten(list(recipe_ids || extra_ids))) AS topping_id,
           flatten(list(exclusion_ids)) AS struck
    FROM lines
    GROUP BY order_id
), entries AS (
    SELECT order_id, if(count(*) = 2, '2x', '') || topping_name AS entry
    FROM pooled JOIN pizza_toppings USING (topping_id)
    WHERE NOT list_contains(struck, topping_id)
    GROUP BY order_id, topping_name
)
SELECT pizza_name || ': ' || string_agg(entry, ', ' ORDER BY lower(entry), entry)
           AS order_description
FROM lines JOIN entries USING (order_id)
GROUP BY order_id, pizza_name
