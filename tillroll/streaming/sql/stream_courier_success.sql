SELECT runner_id, count(*) AS total_orders,
       count(pickup_time) FILTER (lower(trim(coalesce(cancellation, ''), ' ')) IN ('', 'null'))
           AS successful_deliveries,
       ((20000 * successful_deliveries + total_orders) // (2 * total_orders) * 0.01)::DECIMAL(5, 2)
           AS success_rate_percent
FROM current_dispatches
GROUP BY runner_id
