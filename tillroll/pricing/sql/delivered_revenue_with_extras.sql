SELECT sum(price + len(extra_ids))::BIGINT AS total_revenue
FROM delivered_lines JOIN priced_pizzas USING (pizza_id)
