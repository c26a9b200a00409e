WITH visits AS (
    SELECT customer_id, join_date, count(DISTINCT order_date) AS visit_count
    FROM restaurant_sales LEFT JOIN members USING (customer_id)
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
), money AS (
    SELECT customer_id, sum(price)::DECIMAL(18, 2) AS total_spent,
           sum(points)::DECIMAL(18, 2) AS total_points,
           (sum(price) FILTER (order_date < join_date))::DECIMAL(18, 2) AS spent_before_joining
    FROM priced_sales LEFT JOIN members USING (customer_id)
    GROUP BY customer_id
), favourites AS (
    SELECT customer_id, product_name AS favourite_item
    FROM priced_sales
    WHERE product_name IS NOT NULL
    GROUP BY customer_id, product_name
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, product_name) = 1
)
SELECT * FROM visits LEFT JOIN money USING (customer_id) LEFT JOIN favourites USING (customer_id)
