"""Parsed order lines, dispatches and orders shared by all delivery analyses.

Spark prunes unused columns, so strings are parsed only when an analysis needs them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.fulfilment import is_delivered
from tillroll.functions.parsing import (
    extract_first_integer,
    parse_ids,
    parse_measure,
    parse_timestamp,
)
from tillroll.functions.text import is_blank
from tillroll.functions.times import minutes_between
from tillroll.operators.skew import skew_join
from tillroll.sources.tables import Tables

_TRIP_COLUMNS = ("runner_id", "pickup_at", "km", "minutes")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse the topping lists into the array columns ``exclusion_ids`` and ``extra_ids``."""
    return lines.withColumns(
        {"exclusion_ids": parse_ids("exclusions"), "extra_ids": parse_ids("extras")}
    )


def with_change_flags(lines: DataFrame) -> DataFrame:
    """Add ``has_exclusions`` and ``has_extras``, true when the corresponding list is not blank."""
    return lines.withColumns(
        {"has_exclusions": ~is_blank("exclusions"), "has_extras": ~is_blank("extras")}
    )


def parse_dispatches(dispatches: DataFrame) -> DataFrame:
    """Add ``pickup_at``, ``km`` and trip ``minutes``. Unparseable values become null."""
    return dispatches.withColumns(
        {
            "pickup_at": parse_timestamp("pickup_time"),
            # The widest decimal that Spark still sums as a long; a narrower total could overflow.
            "km": parse_measure("distance").cast("decimal(8,2)"),
            "minutes": extract_first_integer("duration"),
        }
    )


def deliveries(tables: Tables) -> DataFrame:
    """Return one parsed row per delivered dispatch, including orders with no lines."""
    delivered = parse_dispatches(tables["runner_orders"].filter(is_delivered()))
    return delivered.select("order_id", *_TRIP_COLUMNS)


def delivered_lines(tables: Tables) -> DataFrame:
    """Return the parsed lines of delivered orders."""
    delivered_ids = tables["runner_orders"].filter(is_delivered()).select("order_id")
    return parse_lines(
        skew_join(tables["customer_orders"], delivered_ids, "order_id", "left_semi")
    )


def lines_with_trips(tables: Tables) -> DataFrame:
    """Join delivered order lines to their trips, to be materialized and reused across analyses.

    Only a write follows the join, so Spark can split the skewed partition of a very large order.
    """
    return tables["customer_orders"].join(deliveries(tables), "order_id")


def order_headers(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate to one row per order: customer, order time, line count and non-null pizza ID count.

    If an order's lines conflict, the smallest customer ID and earliest timestamp are used.
    """
    return lines.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("order_time").alias("ordered_at"),
        F.count("*").alias("pizzas"),
        F.count("pizza_id").alias("identified_pizzas"),
        *extra_aggs,
    )


def delivered_counts(tables: Tables, *by: str, **conditions: Column) -> DataFrame:
    """Count lines matching each condition per delivered order and ``by``, with trip columns.

    A group may span several rows of partial counts, so callers must sum them.
    """
    indicators = {
        name: F.when(cond, 1).otherwise(0).cast("long")
        for name, cond in conditions.items()
    }
    if (lines := tables.stored(lines_with_trips)) is not None:
        return lines.withColumns(indicators).select(
            "order_id", *by, *indicators, *_TRIP_COLUMNS
        )
    agg_exprs = [F.sum(indicator).alias(name) for name, indicator in indicators.items()]
    counts = tables["customer_orders"].groupBy("order_id", *by).agg(*agg_exprs)
    return counts.join(deliveries(tables), "order_id")


def delivered_pizzas(tables: Tables, by: str) -> DataFrame:
    """Return :func:`delivered_counts` for all lines, with the count in a ``pizzas`` column."""
    return delivered_counts(tables, by, pizzas=F.lit(True))


def delivered_orders(tables: Tables) -> DataFrame:
    """Return delivered orders with trip columns and ``pickup_minutes`` since their earliest line."""
    if (lines := tables.stored(lines_with_trips)) is not None:
        orders = order_headers(
            lines, *[F.min(name).alias(name) for name in _TRIP_COLUMNS]
        )
    else:
        orders = order_headers(tables["customer_orders"]).join(
            deliveries(tables), "order_id"
        )
    return orders.withColumn(
        "pickup_minutes", minutes_between("ordered_at", "pickup_at")
    )
