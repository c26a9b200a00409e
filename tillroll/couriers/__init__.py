"""Courier analytics: sign-ups, pickups, delivery times and pay. Source tables call them runners."""
