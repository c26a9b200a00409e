SELECT order_id, min(order_time) AS ordered_at, sum(price) AS revenue,
       sum(len(extra_ids)) FILTER (price IS NOT NULL) AS surcharges
FROM parsed_lines LEFT JOIN priced_pizzas USING (pizza_id)
GROUP BY order_id
