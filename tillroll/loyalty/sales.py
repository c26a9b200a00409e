"""Base sales DataFrames and price and membership expressions for the restaurant analyses."""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import to_hundredths
from tillroll.operators.milestones import Timeline
from tillroll.operators.repeats import weight
from tillroll.operators.skew import skew_join, store_counted
from tillroll.sources.tables import Tables

MEMBERSHIP = Timeline(key="customer_id", day="order_date", milestone="join_date")


def with_menu(
    sales: DataFrame, menu: DataFrame, keep_unknown: bool = False
) -> DataFrame:
    """Join sales to the menu, adding ``product_name``, ``price`` and the price in ``cents``.

    Sales of products missing from the menu are dropped unless ``keep_unknown`` is set.
    """
    priced_menu = menu.withColumn("cents", to_hundredths("price"))
    return skew_join(
        sales, priced_menu, "product_id", "left" if keep_unknown else "inner"
    )


def all_sales(tables: Tables) -> DataFrame:
    return tables["restaurant_sales"]


def shared_sales(tables: Tables) -> DataFrame:
    """Return sales for per-customer aggregations, which must apply each row's ``weight``.

    Within a report, all outputs reuse one pre-aggregated copy, stored by customer with row counts.
    """
    stored = tables.stored(all_sales, partial(store_counted, key="customer_id"))
    return all_sales(tables) if stored is None else stored


def priced_sales(tables: Tables, shared: bool = False) -> DataFrame:
    """Return all sales of menu products, with product name and price.

    If ``shared`` is set, read from :func:`shared_sales`, where a row may represent several sales.
    """
    return with_menu(
        shared_sales(tables) if shared else all_sales(tables), tables["menu"]
    )


def filtered_sales(
    tables: Tables, cutoff: date | None, customers: Collection[str] | None
) -> DataFrame:
    """Return priced sales for ``customers`` up to and including ``cutoff``.

    Pass None to skip either filter. Aggregations must apply each row's ``weight``.
    """
    sales = priced_sales(tables, shared=True)
    if cutoff is not None:
        sales = sales.filter(F.col("order_date") <= cutoff)
    return (
        sales
        if customers is None
        else sales.filter(F.col("customer_id").isin(list(customers)))
    )


def priced_visits(tables: Tables) -> DataFrame:
    """Aggregate ``items`` and ``cents`` per customer and day.

    Even a hot key, such as a shared loyalty card, is reduced to a few rows.
    """
    sales = priced_sales(tables, shared=True)
    visits = sales.groupBy("customer_id", "order_date")
    return visits.agg(
        F.sum(weight(sales)).alias("items"), cents_spent(sales).alias("cents")
    )


def cents_spent(sales: DataFrame) -> Column:
    """Return an aggregate for the total cents of priced ``sales``, raw or pre-aggregated."""
    return F.sum(F.col("cents") * weight(sales))


def is_before_joining() -> Column:
    """Return whether a sale is strictly before the join date, or null if either date is null."""
    return MEMBERSHIP.lies("backward", inclusive=False)


def is_member_sale() -> Column:
    """Return whether a sale is on or after the join date, or null if either date is null."""
    return MEMBERSHIP.lies("forward", inclusive=True)


def days_since_joining() -> Column:
    """Return the days from the join date to the sale: 0 on the join date, negative before it."""
    return F.datediff("order_date", "join_date")
