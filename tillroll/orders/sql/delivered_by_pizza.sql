SELECT pizza_id, count(pizza_id) AS number_delivered
FROM delivered_lines
GROUP BY ALL
