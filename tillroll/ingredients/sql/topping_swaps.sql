WITH left_off AS (
    SELECT topping_id AS excluded_id, extra_ids,
           count(*) OVER (PARTITION BY topping_id) AS excluded_lines
    FROM parsed_lines JOIN pizza_toppings ON list_contains(exclusion_ids, topping_id)
)
SELECT excluded_id, topping_id AS added_id, count(*) AS swap_lines, excluded_lines,
       ((20000 * swap_lines + excluded_lines) // (2 * excluded_lines) * 0.01)::DECIMAL(5, 2)
           AS swap_percent
FROM left_off JOIN pizza_toppings ON list_contains(extra_ids, topping_id)
WHERE topping_id <> excluded_id
GROUP BY excluded_id, topping_id, excluded_lines
