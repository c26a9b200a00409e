WITH weekdays AS (
    SELECT dayname(DATE '2021-01-04' + days::INTEGER) AS day_of_week FROM range(7) AS t (days)
), grid AS (
    SELECT day_of_week, unnest(list_append(range(24), NULL))::INTEGER AS hour_of_day FROM weekdays
)
SELECT day_of_week, hour_of_day, count(order_id) AS pizzas, count(DISTINCT order_id) AS order_count
FROM grid
LEFT JOIN customer_orders
  ON dayname(order_time) = day_of_week AND coalesce(hour(order_time) = hour_of_day, true)
GROUP BY ALL
