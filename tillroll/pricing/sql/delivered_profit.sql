SELECT sum(revenue)::BIGINT AS total_revenue,
       (sum(km) * 0.30)::DECIMAL(20, 4) AS total_runner_cost,
       (total_revenue - total_runner_cost)::DECIMAL(20, 4) AS net_profit
FROM parsed_dispatches LEFT JOIN order_charges USING (order_id)
WHERE is_delivered
