WITH bought AS (
    SELECT DISTINCT customer_id, order_date, product_id
    FROM priced_sales
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS visits FROM bought
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS visits_together,
       a.visits AS visits_a, b.visits AS visits_b,
       count(*) * (SELECT count(DISTINCT (customer_id, order_date)) FROM bought)
           / (a.visits * b.visits) AS lift
FROM counted AS a JOIN counted AS b USING (customer_id, order_date)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.visits, b.visits
