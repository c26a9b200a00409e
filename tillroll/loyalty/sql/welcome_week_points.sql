SELECT customer_id,
       sum(if(order_date - join_date BETWEEN 0 AND 6, price * 20, points))::DECIMAL(18, 2)
           AS total_points
FROM priced_sales JOIN members USING (customer_id)
WHERE order_date <= DATE '2021-01-31'
GROUP BY ALL
