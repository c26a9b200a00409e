WITH monthly AS (
    SELECT runner_id, date_trunc('month', pickup_at)::DATE AS pickup_month, count(*) AS trips,
           ((((sum(km) * 12000)::HUGEINT + sum(minutes)) // (2 * sum(minutes)))::BIGINT * 0.01)
               ::DECIMAL(18, 2) AS speed
    FROM parsed_dispatches
    WHERE is_delivered AND runner_id IS NOT NULL AND pickup_at IS NOT NULL
      AND km > 0 AND minutes > 0
    GROUP BY runner_id, pickup_month
)
SELECT *,
       (speed - lag(speed) OVER (PARTITION BY runner_id ORDER BY pickup_month))::DECIMAL(18, 2)
           AS speed_change
FROM monthly
