WITH RECURSIVE known AS (
    SELECT list_intersect(extra_ids, (SELECT list(topping_id) FROM pizza_toppings)) AS basket
    FROM parsed_lines
), baskets AS (
    SELECT basket, count(*) AS lines FROM known WHERE len(basket) > 0 GROUP BY basket
), frequent (ids, line_count) AS (
    SELECT []::BIGINT[], 0::BIGINT
    UNION ALL
    SELECT list_append(ids, id), sum(lines)::BIGINT
    FROM (
        SELECT ids, lines, unnest(basket) AS id
        FROM frequent JOIN baskets ON list_has_all(basket, ids)
    )
    WHERE len(ids) = 0 OR id > ids[-1]
    GROUP BY ids, id
    HAVING 200 * sum(lines) >= (SELECT sum(lines) FROM baskets)
)
SELECT array_to_string(ids, ',') AS topping_ids, len(ids)::INTEGER AS set_size, line_count
FROM frequent
WHERE len(ids) > 0
