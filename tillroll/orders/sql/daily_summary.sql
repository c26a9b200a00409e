WITH lines AS (
    SELECT *, order_time::DATE AS order_date,
           count(*) OVER (PARTITION BY order_id, order_time::DATE) AS order_size
    FROM parsed_lines LEFT JOIN parsed_dispatches USING (order_id)
)
SELECT order_date, count(*) AS pizzas, count(DISTINCT order_id) AS order_count,
       count(*) FILTER (is_delivered) AS delivered_pizzas,
       count(*) FILTER (is_delivered AND (has_exclusions OR has_extras)) AS changed_pizzas,
       count(*) FILTER (is_delivered AND has_exclusions AND has_extras) AS both_changes,
       max(if(is_delivered, order_size, 0)) AS largest_delivery
FROM lines
GROUP BY order_date
