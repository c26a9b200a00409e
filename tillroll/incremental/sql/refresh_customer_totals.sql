SELECT customer_id, count(*) AS items_bought, count(DISTINCT order_date) AS visit_count,
       max(order_date) AS last_visit, coalesce(sum(price), 0)::DECIMAL(18, 2) AS total_spent,
       coalesce(sum(price * if(product_id = 1, 20, 10)), 0)::DECIMAL(18, 2) AS total_points
FROM restaurant_sales LEFT JOIN menu USING (product_id)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
