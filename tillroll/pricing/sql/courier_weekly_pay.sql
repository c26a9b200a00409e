SELECT runner_id, floor((pickup_at::DATE - DATE '2021-01-01') / 7)::BIGINT + 1 AS week_number,
       count(*) AS trips, count(*) - count(km) AS unmeasured_trips,
       coalesce(sum(km), 0)::DECIMAL(18, 2) AS total_km,
       round(total_km * 0.30, 2)::DECIMAL(18, 2) AS pay
FROM parsed_dispatches
WHERE runner_id IS NOT NULL AND pickup_at IS NOT NULL
GROUP BY runner_id, week_number
