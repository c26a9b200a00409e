SELECT order_id, runner_id, count(pizza_id) AS pizzas,
       date_sub('minute', min(order_time), pickup_at) AS wait
FROM delivered_lines
GROUP BY order_id, runner_id, pickup_at
