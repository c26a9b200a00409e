SELECT topping_name, count(*) AS count
FROM (SELECT unnest(exclusion_ids) AS topping_id FROM parsed_lines)
JOIN pizza_toppings USING (topping_id)
GROUP BY ALL
ORDER BY count DESC, topping_name NULLS LAST
LIMIT 1
