SELECT customer_id, count(*) AS total_items, sum(price)::DECIMAL(18, 2) AS total_amount
FROM priced_sales JOIN members USING (customer_id)
WHERE order_date < join_date
GROUP BY ALL
