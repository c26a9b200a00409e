WITH placed AS (
    SELECT revenue AS earned, km, unnest(['day', 'month', 'all']) AS grain,
           unnest([strftime(ordered_at, '%Y-%m-%d'), strftime(ordered_at, '%Y-%m'), 'all']) AS name
    FROM parsed_dispatches LEFT JOIN order_charges USING (order_id)
    WHERE is_delivered
)
SELECT grain, coalesce(name, 'unknown') AS period, count(*) AS deliveries,
       coalesce(sum(earned), 0)::BIGINT AS revenue,
       (coalesce(sum(km), 0) * 0.30)::DECIMAL(20, 4) AS runner_cost,
       (revenue - runner_cost)::DECIMAL(20, 4) AS net_profit
FROM placed
GROUP BY grain, period
