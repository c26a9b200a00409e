"""Restaurant loyalty analytics: customer purchases, membership impact and points earned.

Customer codes and product names are matched exactly. Duplicate sales rows are separate purchases.
"""
