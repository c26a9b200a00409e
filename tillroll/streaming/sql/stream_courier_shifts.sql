WITH pickups AS (
    SELECT runner_id, pickup_at,
           pickup_at > lag(pickup_at) OVER in_order + INTERVAL 90 MINUTE AS after_break
    FROM parsed_dispatches
    WHERE runner_id IS NOT NULL AND pickup_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY runner_id ORDER BY pickup_at)
), numbered AS (
    SELECT *,
           count(*) FILTER (after_break) OVER (PARTITION BY runner_id ORDER BY pickup_at) AS shift
    FROM pickups
)
SELECT runner_id, min(pickup_at) AS first_pickup, max(pickup_at) AS last_pickup, count(*) AS pickups
FROM numbered
GROUP BY runner_id, shift
