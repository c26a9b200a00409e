SELECT runner_id,
       floor((registration_date - DATE '2021-01-01') / 7)::BIGINT + 1 AS signup_week,
       count(order_id) AS total_orders,
       count(*) FILTER (is_delivered) AS successful_deliveries,
       ((20000 * successful_deliveries + total_orders) // nullif(2 * total_orders, 0) * 0.01)
           ::DECIMAL(5, 2) AS success_rate_percent,
       (sum(km) FILTER (is_delivered))::DECIMAL(18, 2) AS total_km,
       max(minutes) FILTER (is_delivered) - min(minutes) FILTER (is_delivered) AS duration_range
FROM runners FULL JOIN parsed_dispatches USING (runner_id)
WHERE runner_id IS NOT NULL
GROUP BY runner_id, registration_date
