WITH chosen AS (
    SELECT customer_id, product_id
    FROM restaurant_sales JOIN members USING (customer_id)
    WHERE order_date >= join_date
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY order_date, product_id NULLS LAST
    ) = 1
)
SELECT customer_id, product_name
FROM chosen JOIN menu USING (product_id)
