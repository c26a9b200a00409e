SELECT sum(if(lower(exclusions) NOT IN ('', 'null') AND lower(extras) NOT IN ('', 'null'), 1, 0))
           ::BIGINT AS has_both
FROM delivered_lines
