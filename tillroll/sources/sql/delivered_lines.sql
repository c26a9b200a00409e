SELECT parsed_lines.*, runner_id, pickup_at, km, minutes
FROM parsed_lines JOIN parsed_dispatches USING (order_id)
WHERE is_delivered
