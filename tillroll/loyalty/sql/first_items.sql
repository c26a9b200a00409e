WITH first_day AS (
    SELECT * FROM restaurant_sales
    WHERE customer_id IS NOT NULL
    QUALIFY order_date = min(order_date) OVER (PARTITION BY customer_id)
)
SELECT customer_id, order_date, product_name
FROM first_day JOIN menu USING (product_id)
