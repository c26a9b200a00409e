SELECT order_id, runner_id, pickup_at, km, minutes,
       if(is_cancelled, cancellation, NULL) AS cancellation, is_picked_up, is_delivered,
       len([lost
            FOR lost IN [if(pickup_at IS NULL, pickup_time, NULL), if(km IS NULL, distance, NULL),
                         if(minutes IS NULL, duration, NULL)]
            IF lower(trim(lost, ' ')) NOT IN ('', 'null')])::INTEGER AS unreadable_fields
FROM parsed_dispatches
