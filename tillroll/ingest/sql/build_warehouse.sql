WITH months AS (
    SELECT order_id, strftime(min(order_time), '%Y-%m') AS month FROM customer_orders GROUP BY ALL
), stored (table_name, month, order_id) AS (
    SELECT 'customer_orders', month, order_id FROM customer_orders JOIN months USING (order_id)
    UNION ALL
    SELECT 'runner_orders', month, order_id FROM runner_orders LEFT JOIN months USING (order_id)
    UNION ALL SELECT 'restaurant_sales', strftime(order_date, '%Y-%m'), NULL FROM restaurant_sales
    UNION ALL SELECT 'menu', 'all', NULL FROM menu
    UNION ALL SELECT 'members', 'all', NULL FROM members
    UNION ALL SELECT 'runners', 'all', NULL FROM runners
    UNION ALL SELECT 'pizza_names', 'all', NULL FROM pizza_names
    UNION ALL SELECT 'pizza_recipes', 'all', NULL FROM pizza_recipes
    UNION ALL SELECT 'pizza_toppings', 'all', NULL FROM pizza_toppings
)
SELECT table_name, coalesce(month, 'unknown') AS period, count(*) AS row_count,
       nullif(count(DISTINCT order_id), 0) AS order_count
FROM stored
GROUP BY table_name, month
