WITH lines AS (
    SELECT order_id, pizza_name,
           (SELECT string_agg(topping_name, ', ' ORDER BY lower(topping_name), topping_name)
            FROM unnest(exclusion_ids) AS ids (topping_id) JOIN pizza_toppings USING (topping_id))
               AS left_off,
           (SELECT string_agg(topping_name, ', ' ORDER BY lower(topping_name), topping_name)
            FROM unnest(extra_ids) AS ids (topping_id) JOIN pizza_toppings USING (topping_id))
               AS added
    FROM parsed_lines JOIN pizza_names USING (pizza_id)
)
SELECT order_id, pizza_name || concat(' - Exclude ' || left_off, ' - Extra ' || added) AS order_item
FROM lines
