"""Topping analyses: recipes, customisations, kitchen labels and usage.

Several results have two variants. The *pooled* variant works at the order level, so a change to
one pizza applies to every pizza in the order. The other variant treats each pizza independently.
"""
