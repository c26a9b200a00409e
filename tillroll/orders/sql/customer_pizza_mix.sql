SELECT customer_id, pizza_name, count(pizza_name) AS order_count
FROM customer_orders JOIN pizza_names USING (pizza_id)
GROUP BY ALL
