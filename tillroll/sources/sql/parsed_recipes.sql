SELECT pizza_id,
       [CAST(token AS BIGINT)
        FOR token IN string_split(replace(coalesce(toppings, ''), ' ', ''), ',')
        IF token SIMILAR TO '[0-9]+' AND TRY_CAST(token AS BIGINT) IS NOT NULL] AS recipe_ids
FROM pizza_recipes
