SELECT order_id, customer_id, pizza_id, order_time, exclusion_ids, extra_ids,
       (if(has_exclusions, len(string_split(exclusions, ',')) - len(exclusion_ids), 0)
        + if(has_extras, len(string_split(extras, ',')) - len(extra_ids), 0))::INTEGER AS bad_tokens
FROM parsed_lines
