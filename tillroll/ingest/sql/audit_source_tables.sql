WITH stored AS (
    SELECT 'restaurant_sales' AS table_name, *
    FROM (UNPIVOT (SELECT coalesce(list(COLUMNS(*)::TEXT), []) FROM restaurant_sales) ON COLUMNS(*))
    UNION ALL
    SELECT 'menu' AS table_name, *
    FROM (UNPIVOT (SELECT coalesce(list(COLUMNS(*)::TEXT), []) FROM menu) ON COLUMNS(*))
    UNION ALL
    SELECT 'members' AS table_name, *
    FROM (UNPIVOT (SELECT coalesce(list(COLUMNS(*)::TEXT), []) FROM members) ON COLUMNS(*))
    UNION ALL
    SELECT 'customer_orders' AS table_name, *
    FROM (UNPIVOT (SELECT coalesce(list(COLUMNS(*)::TEXT), []) FROM customer_orders) ON COLUMNS(*))
    UNION ALL
    SELECT 'runner_orders' AS table_name, *
    FROM (UNPIVOT (SELECT coalesce(list(COLUMNS(*)::TEXT), []) FROM runner_orders) ON COLUMNS(*))
    UNION ALL
    SELECT 'runners' AS table_name, *
    FROM (UNPIVOT (SELECT coalesce(list(COLUMNS(*)::TEXT), []) FROM runners) ON COLUMNS(*))
    UNION ALL
    SELECT 'pizza_names' AS table_name, *
    FROM (UNPIVOT (SELECT coalesce(list(COLUMNS(*)::TEXT), []) FROM pizza_names) ON COLUMNS(*))
    UNION ALL
    SELECT 'pizza_recipes' AS table_name, *
    FROM (UNPIVOT (SELECT coalesce(list(COLUMNS(*)::TEXT), []) FROM pizza_recipes) ON COLUMNS(*))
    UNION ALL
    SELECT 'pizza_toppings' AS table_name, *
    FROM (UNPIVOT (SELECT coalesce(list(COLUMNS(*)::TEXT), []) FROM pizza_toppings) ON COLUMNS(*))
), links (table_name, name, target) AS (
    VALUES ('restaurant_sales', 'product_id', 'menu'),
           ('customer_orders', 'order_id', 'runner_orders'),
           ('customer_orders', 'pizza_id', 'pizza_names'),
           ('runner_orders', 'order_id', 'customer_orders'),
           ('runner_orders', 'runner_id', 'runners'),
           ('pizza_recipes', 'pizza_id', 'pizza_names')
), cells AS (
    SELECT table_name, name, unnest(value) AS cell FROM stored
), broken AS (
    SELECT cells.table_name, cells.name, count(cells.cell) AS unmatched
    FROM cells
    JOIN links USING (table_name, name)
    ANTI JOIN cells AS found
      ON found.table_name = target AND found.name = cells.name AND found.cell = cells.cell
    GROUP BY ALL
)
SELECT table_name, name AS column_name, len(value) AS row_count,
       len([cell FOR cell IN value IF cell IS NULL]) AS null_count,
       len([cell FOR cell IN value IF lower(trim(cell, ' ')) IN ('', 'null')]) AS blank_text_count,
       if(target IS NULL, NULL, coalesce(unmatched, 0)) AS unmatched_count
FROM stored LEFT JOIN links USING (table_name, name) LEFT JOIN broken USING (table_name, name)
