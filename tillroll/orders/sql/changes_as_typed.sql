SELECT customer_id,
       count(*) FILTER (NOT no_exclusions OR NOT no_extras) AS at_least_one_change,
       count(*) FILTER (no_exclusions AND no_extras) AS no_changes
FROM (
    SELECT customer_id, lower(exclusions) IN ('', 'null') AS no_exclusions,
           lower(coalesce(extras, '')) IN ('', 'null') AS no_extras
    FROM delivered_lines
)
GROUP BY customer_id
