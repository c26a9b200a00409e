SELECT runner_id, count(*) AS total_orders, count(*) FILTER (is_delivered) AS successful_deliveries,
       ((20000 * successful_deliveries + total_orders) // (2 * total_orders) * 0.01)::DECIMAL(5, 2)
           AS success_rate_percent
FROM parsed_dispatches
GROUP BY runner_id
