WITH trips AS (
    SELECT pickup_at, epoch(pickup_at)::HUGEINT AS starts, starts + minutes::HUGEINT * 60 AS ends
    FROM parsed_dispatches
    WHERE is_delivered AND pickup_at IS NOT NULL AND minutes > 0
), instants AS (
    SELECT pickup_at, starts AS instant, count(*) AS pickups FROM trips GROUP BY ALL
), loads AS (
    SELECT instants.pickup_at, pickups, count(*) AS under_way
    FROM instants JOIN trips ON starts <= instant AND instant < ends
    GROUP BY ALL
)
SELECT pickup_at::DATE AS pickup_date, sum(pickups)::BIGINT AS trips, max(under_way) AS peak_trips,
       first(pickup_at ORDER BY under_way DESC, pickup_at) AS peak_at
FROM loads
GROUP BY pickup_date
