SELECT *,
       CASE WHEN pickup_time SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d' AND pickup_time >= '0001'
            THEN try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S') END AS pickup_at,
       TRY_CAST(replace(replace(distance, 'km', ''), ' ', '') AS DECIMAL(5, 2)) AS km,
       TRY_CAST(regexp_extract(duration, '[0-9]+') AS BIGINT) AS minutes,
       lower(trim(coalesce(cancellation, ''), ' ')) NOT IN ('', 'null') AS is_cancelled,
       pickup_time IS NOT NULL AS is_picked_up,
       is_picked_up AND NOT is_cancelled AS is_delivered
FROM runner_orders
