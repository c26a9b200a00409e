SELECT order_id, row_number() OVER in_order AS version, update_id, updated_at AS valid_from,
       lead(updated_at) OVER in_order AS valid_to, is_deleted,
       runner_id, pickup_time, distance, duration, cancellation
FROM (
    SELECT DISTINCT * FROM runner_order_updates
    UNION ALL BY NAME
    SELECT *, false AS is_deleted FROM runner_orders
)
WINDOW in_order AS (PARTITION BY order_id ORDER BY updated_at NULLS FIRST, update_id)
