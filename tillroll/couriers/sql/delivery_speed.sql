SELECT runner_id, order_id,
       (((2 * n + sign(n) * d) // (2 * d))::BIGINT * 0.01)::DECIMAL(18, 2) AS speed
FROM (
    SELECT *, (km * 100)::HUGEINT * 60 AS n, nullif(minutes, 0)::HUGEINT AS d
    FROM parsed_dispatches
    WHERE is_delivered
)
