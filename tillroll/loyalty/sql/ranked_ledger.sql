SELECT customer_id, order_date, product_name, price,
       if(is_member, 'Y', 'N') AS member_status,
       if(is_member, dense_rank() OVER visits, NULL) AS ranking
FROM (
    SELECT *, order_date >= join_date AS is_member
    FROM priced_sales LEFT JOIN members USING (customer_id)
)
WINDOW visits AS (PARTITION BY customer_id, is_member ORDER BY order_date)
