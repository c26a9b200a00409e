SELECT pizza_id, coalesce(price, 0) AS price
FROM pizza_names
LEFT JOIN (VALUES ('meatlovers', 12), ('vegetarian', 10)) AS prices (listed, price)
  ON lower(pizza_name) = listed
