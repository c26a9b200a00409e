WITH lines AS (
    SELECT pizza_id, sum(len(extra_ids)) OVER (PARTITION BY order_id) AS order_extras
    FROM parsed_lines JOIN parsed_dispatches USING (order_id)
    WHERE is_picked_up
)
SELECT sum(price + order_extras)::BIGINT AS total_revenue
FROM lines JOIN priced_pizzas USING (pizza_id)
