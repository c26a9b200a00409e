SELECT product_name, count(*) AS num_purchased
FROM priced_sales
GROUP BY ALL
ORDER BY num_purchased DESC, product_name NULLS LAST
LIMIT 1
