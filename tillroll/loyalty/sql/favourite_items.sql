SELECT customer_id, product_name, count(*) AS purchase_count
FROM priced_sales
GROUP BY customer_id, product_name
QUALIFY count(*) = max(count(*)) OVER (PARTITION BY customer_id)
