SELECT time_bucket(INTERVAL 15 MINUTE, order_time) - to_minutes(earlier) AS period_start,
       topping_id, count(*) AS portions
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM line_portions)
JOIN pizza_toppings USING (topping_id)
WHERE order_time IS NOT NULL
GROUP BY ALL
