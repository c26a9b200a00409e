SELECT customer_id, count(DISTINCT order_date) AS visit_count
FROM restaurant_sales
GROUP BY ALL
