SELECT customer_id,
       count(*) FILTER (has_exclusions OR has_extras) AS at_least_one_change,
       count(*) - at_least_one_change AS no_changes
FROM delivered_lines
GROUP BY customer_id
