WITH daily AS (
    SELECT customer_id, order_date,
           coalesce(sum(if(order_date - join_date BETWEEN 0 AND 6, price * 20, points)), 0)
               AS earned
    FROM priced_sales JOIN members USING (customer_id)
    WHERE order_date IS NOT NULL
    GROUP BY customer_id, order_date
)
SELECT customer_id, order_date, earned::DECIMAL(18, 2) AS points_earned,
       (sum(earned) OVER (PARTITION BY customer_id ORDER BY order_date))::DECIMAL(18, 2)
           AS points_balance
FROM daily
