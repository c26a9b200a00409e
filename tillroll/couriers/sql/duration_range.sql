SELECT max(minutes) - min(minutes) AS largest_difference
FROM parsed_dispatches
WHERE is_delivered
