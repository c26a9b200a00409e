"""Fulfilment status expressions for dispatched orders.

These expressions use the raw pickup time string. Any non-null value, even the text ``pending`` or
``null``, counts as a pickup, whether or not it parses as a timestamp.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.columns import ColumnOrName, as_column
from tillroll.functions.text import is_blank


def is_picked_up(pickup: ColumnOrName = "pickup_time") -> Column:
    """Return whether a pickup was recorded, even if the order was cancelled. Never null."""
    return as_column(pickup).isNotNull()


def is_delivered(
    pickup: ColumnOrName = "pickup_time", cancellation: ColumnOrName = "cancellation"
) -> Column:
    """Return whether the order was picked up and not cancelled. Never null."""
    return is_picked_up(pickup) & is_blank(cancellation)


def dispatch_status(
    pickup: ColumnOrName = "pickup_time", cancellation: ColumnOrName = "cancellation"
) -> Column:
    """Classify an order as ``cancelled``, ``delivered`` or ``open`` (awaiting pickup)."""
    return (
        F.when(~is_blank(cancellation), "cancelled")
        .when(is_picked_up(pickup), "delivered")
        .otherwise("open")
    )
