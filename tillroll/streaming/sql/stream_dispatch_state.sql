WITH counts AS (
    SELECT order_id, count(DISTINCT update_id) AS update_count
    FROM runner_order_updates
    GROUP BY order_id
)
SELECT order_id, update_count, update_id, updated_at, runner_id,
       CASE WHEN is_deleted THEN 'deleted'
            WHEN lower(trim(cancellation, ' ')) NOT IN ('', 'null') THEN 'cancelled'
            WHEN pickup_time IS NULL THEN 'open'
            ELSE 'delivered' END AS status
FROM latest_updates JOIN counts USING (order_id)
