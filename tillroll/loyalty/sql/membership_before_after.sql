SELECT customer_id, join_date,
       count(*) FILTER (age < 0) AS items_before,
       coalesce(sum(price) FILTER (age < 0), 0)::DECIMAL(18, 2) AS spent_before,
       count(DISTINCT age) FILTER (age BETWEEN -30 AND -1) AS visits_prior,
       coalesce(sum(price) FILTER (age BETWEEN -30 AND -1), 0)::DECIMAL(18, 2) AS spent_prior,
       count(DISTINCT age) FILTER (age BETWEEN 0 AND 29) AS visits_after,
       coalesce(sum(price) FILTER (age BETWEEN 0 AND 29), 0)::DECIMAL(18, 2) AS spent_after
FROM (
    SELECT *, order_date - join_date AS age
    FROM members LEFT JOIN priced_sales USING (customer_id)
)
WHERE join_date IS NOT NULL
GROUP BY customer_id, join_date
