SELECT customer_id, order_date, product_name, price,
       if(order_date >= join_date, 'Y', 'N') AS member_status
FROM priced_sales LEFT JOIN members USING (customer_id)
