SELECT order_id, min(customer_id) AS customer_id, min(order_time) AS ordered_at,
       count(customer_orders.order_id) AS pizzas, runner_id,
       CASE WHEN is_cancelled IS NULL THEN 'undispatched'
            WHEN is_cancelled THEN 'cancelled'
            WHEN is_picked_up THEN 'delivered'
            ELSE 'open' END AS status,
       date_sub('minute', min(order_time), pickup_at) AS pickup_minutes, km, minutes
FROM customer_orders FULL JOIN parsed_dispatches USING (order_id)
GROUP BY order_id, runner_id, is_cancelled, is_picked_up, pickup_at, km, minutes
