SELECT customer_id, order_date, product_id, product_name, price,
       price * CASE WHEN product_id = 1 THEN 20 ELSE 10 END AS points
FROM restaurant_sales JOIN menu USING (product_id)
