SELECT customer_id, sum(points)::DECIMAL(18, 2) AS total_points
FROM priced_sales
GROUP BY ALL
