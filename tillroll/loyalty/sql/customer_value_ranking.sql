WITH customers AS (
    SELECT customer_id, coalesce(sum(price), 0)::DECIMAL(18, 2) AS total_spent,
           count(DISTINCT order_date) AS visit_count, max(order_date) AS last_visit
    FROM priced_sales
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT customer_id, total_spent, visit_count,
       (max(last_visit) OVER () - last_visit)::INTEGER AS days_since_visit,
       rank() OVER by_spend AS spend_rank,
       sum(total_spent) OVER by_spend / nullif(sum(total_spent) OVER (), 0) AS cumulative_share
FROM customers
WINDOW by_spend AS (ORDER BY total_spent DESC)
