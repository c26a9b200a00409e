SELECT lower(trim(cancellation, ' ')) AS reason,
       (row_number() OVER (ORDER BY count(DISTINCT order_id) DESC, reason))::INTEGER AS reason_rank,
       count(DISTINCT order_id) AS cancelled_orders,
       count(customer_orders.order_id) AS pizzas_lost
FROM parsed_dispatches LEFT JOIN customer_orders USING (order_id)
WHERE is_cancelled
GROUP BY reason
QUALIFY reason_rank <= 10
