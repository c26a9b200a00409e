WITH last_visit AS (
    SELECT * FROM restaurant_sales JOIN members USING (customer_id)
    WHERE order_date < join_date
    QUALIFY order_date = max(order_date) OVER (PARTITION BY customer_id)
)
SELECT customer_id, product_name
FROM last_visit JOIN menu USING (product_id)
