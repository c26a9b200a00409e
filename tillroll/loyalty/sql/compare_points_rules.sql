WITH rules (rule_set, per_dollar, bonus_product, multiplier, welcome_days) AS (
    VALUES ('standard', 10, 1, 2, 0), ('welcome_week', 10, 1, 2, 7), ('proposed', 8, 2, 3, 14)
), sales AS MATERIALIZED (
    SELECT * FROM priced_sales LEFT JOIN members USING (customer_id) WHERE customer_id IS NOT NULL
), earned AS (
    SELECT rule_set, customer_id, coalesce(sum(price * per_dollar), 0) AS plain,
           coalesce(sum(price * per_dollar * (multiplier - 1)) FILTER (
               product_id = bonus_product OR order_date - join_date BETWEEN 0 AND welcome_days - 1
           ), 0) AS bonus
    FROM sales, rules
    GROUP BY ALL
), compared AS (
    SELECT *, plain + bonus - sum(plain + bonus) FILTER (rule_set = 'standard')
                                  OVER (PARTITION BY customer_id) AS gain
    FROM earned
)
SELECT rule_set, count(customer_id) AS customers,
       CAST(coalesce(sum(plain + bonus), 0) AS DECIMAL(18, 2)) AS total_points,
       CAST(coalesce(sum(bonus), 0) AS DECIMAL(18, 2)) AS bonus_points,
       count(*) FILTER (gain > 0) AS customers_gaining,
       count(*) FILTER (gain < 0) AS customers_losing
FROM rules LEFT JOIN compared USING (rule_set)
GROUP BY rule_set
