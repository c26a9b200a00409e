SELECT customer_id, sum(price)::DECIMAL(18, 2) AS total_spent
FROM priced_sales
GROUP BY ALL
