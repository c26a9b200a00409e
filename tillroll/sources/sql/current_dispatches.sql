SELECT order_id, runner_id, pickup_time, distance, duration, cancellation
FROM runner_orders ANTI JOIN latest_updates USING (order_id)
UNION ALL
SELECT order_id, runner_id, pickup_time, distance, duration, cancellation
FROM latest_updates
WHERE NOT is_deleted
