SELECT runner_id, count(*) AS successful_orders
FROM parsed_dispatches
WHERE is_delivered
GROUP BY ALL
