WITH enrolled AS (
    SELECT *, date_trunc('month', join_date)::DATE AS cohort_month FROM members
), cohorts AS (
    SELECT cohort_month, count(*) AS cohort_size,
           date_diff('month', cohort_month, (SELECT max(order_date) FROM restaurant_sales)) AS age
    FROM enrolled
    GROUP BY cohort_month
), calendar AS (
    SELECT *, unnest(range(age + 1))::INTEGER AS months_since_joining FROM cohorts
), visits AS (
    SELECT customer_id, cohort_month,
           date_diff('month', cohort_month, order_date) AS months_since_joining
    FROM restaurant_sales JOIN enrolled USING (customer_id)
    WHERE order_date >= join_date
)
SELECT cohort_month, months_since_joining, cohort_size,
       count(DISTINCT customer_id) AS active_members,
       ((20000 * active_members + cohort_size) // (2 * cohort_size) * 0.01)::DECIMAL(5, 2)
           AS retention_percent
FROM calendar LEFT JOIN visits USING (cohort_month, months_since_joining)
GROUP BY cohort_month, months_since_joining, cohort_size
