SELECT *,
       [CAST(token AS BIGINT)
        FOR token IN string_split(replace(coalesce(exclusions, ''), ' ', ''), ',')
        IF token SIMILAR TO '[0-9]+' AND TRY_CAST(token AS BIGINT) IS NOT NULL] AS exclusion_ids,
       [CAST(token AS BIGINT)
        FOR token IN string_split(replace(coalesce(extras, ''), ' ', ''), ',')
        IF token SIMILAR TO '[0-9]+' AND TRY_CAST(token AS BIGINT) IS NOT NULL] AS extra_ids,
       lower(trim(coalesce(exclusions, ''), ' ')) NOT IN ('', 'null') AS has_exclusions,
       lower(trim(coalesce(extras, ''), ' ')) NOT IN ('', 'null') AS has_extras
FROM customer_orders
