SELECT order_time::DATE AS order_date, count(*) AS delivered_pizzas, sum(price)::BIGINT AS revenue
FROM delivered_lines JOIN priced_pizzas USING (pizza_id)
GROUP BY order_date
