"""Pizza order analytics: volume, timing, customers and delivery outcomes.

A *line* is one pizza in ``customer_orders``; duplicate lines are separate pizzas. A *dispatch* is
an order's row in ``runner_orders``.
"""
