WITH lines AS (
    SELECT order_id, pizza_name,
           [id FOR id IN recipe_ids IF NOT list_contains(exclusion_ids, id)] || extra_ids AS used
    FROM parsed_lines JOIN pizza_names USING (pizza_id) JOIN parsed_recipes USING (pizza_id)
), quantities AS (
    SELECT used, topping_name, if(count(*) > 1, count(*) || 'x', '') || topping_name AS entry
    FROM (SELECT used, unnest(used) AS topping_id FROM (SELECT DISTINCT used FROM lines))
    JOIN pizza_toppings USING (topping_id)
    GROUP BY used, topping_name
), texts AS (
    SELECT used, string_agg(entry, ', ' ORDER BY lower(topping_name), topping_name) AS entries
    FROM quantities
    GROUP BY used
)
SELECT order_id, pizza_name || ': ' || coalesce(entries, '') AS order_description
FROM lines LEFT JOIN texts USING (used)
