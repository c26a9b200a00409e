SELECT customer_id, count(*) AS items_bought,
       coalesce(sum(points), 0)::DECIMAL(18, 2) AS total_points,
       coalesce(sum(points) FILTER (order_date >= join_date), 0)::DECIMAL(18, 2) AS member_points
FROM priced_sales LEFT JOIN members USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
