WITH takings AS (
    SELECT * FROM parsed_dispatches LEFT JOIN order_charges USING (order_id)
)
SELECT basis, coalesce(sum(revenue), 0)::BIGINT AS pizza_revenue,
       coalesce(sum(surcharges), 0)::BIGINT AS extras_revenue,
       (coalesce(sum(km), 0) * 0.30)::DECIMAL(20, 4) AS runner_cost,
       (pizza_revenue - runner_cost)::DECIMAL(20, 4) AS net_profit
FROM (VALUES ('picked_up'), ('delivered')) AS bases (basis)
LEFT JOIN takings ON if(basis = 'delivered', is_delivered, is_picked_up)
GROUP BY basis
