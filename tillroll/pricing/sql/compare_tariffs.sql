WITH tariffs (tariff, meatlovers, vegetarian, per_extra, per_km) AS (
    VALUES ('current', 12, 10, 0, 0.30), ('paid_extras', 12, 10, 1, 0.30),
           ('proposed', 13.50, 11, 0.75, 0.45)
), charges AS (
    SELECT tariff, order_id,
           sum(CASE lower(pizza_name) WHEN 'meatlovers' THEN meatlovers
                                      WHEN 'vegetarian' THEN vegetarian ELSE 0 END
               + per_extra * len(extra_ids)) AS charged
    FROM tariffs, parsed_lines JOIN pizza_names USING (pizza_id)
    GROUP BY ALL
), orders AS (
    SELECT tariff, order_id, coalesce(charged, 0) AS earned, coalesce(km, 0) * per_km AS cost
    FROM tariffs CROSS JOIN parsed_dispatches LEFT JOIN charges USING (tariff, order_id)
    WHERE is_delivered
)
SELECT tariff, count(order_id) AS deliveries,
       CAST(coalesce(sum(earned), 0) AS DECIMAL(18, 2)) AS revenue,
       CAST(coalesce(sum(cost), 0) AS DECIMAL(20, 4)) AS runner_cost,
       CAST(coalesce(sum(earned - cost), 0) AS DECIMAL(20, 4)) AS net_profit,
       count(*) FILTER (cost > earned) AS loss_orders
FROM tariffs LEFT JOIN orders USING (tariff)
GROUP BY tariff
