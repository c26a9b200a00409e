WITH days AS (
    SELECT unnest(generate_series(min(order_time)::DATE, max(order_time)::DATE, INTERVAL 1 DAY))
               ::DATE AS order_date
    FROM delivered_lines
), grid AS (
    SELECT topping_id, unnest((SELECT list(order_date) FROM days)) AS order_date FROM pizza_toppings
), used AS (
    SELECT order_id, topping_id, order_time::DATE AS order_date
    FROM line_portions JOIN parsed_dispatches USING (order_id)
    WHERE is_delivered
)
SELECT topping_id, order_date, count(order_id) AS portions,
       (sum(count(order_id)) OVER week)::BIGINT AS portions_7d
FROM grid LEFT JOIN used USING (topping_id, order_date)
GROUP BY topping_id, order_date
WINDOW week AS (PARTITION BY topping_id ORDER BY order_date RANGE INTERVAL 6 DAY PRECEDING)
