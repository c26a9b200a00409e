"""Order outcome metrics: deliveries, topping changes and cancellation reasons."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.fulfilment import is_delivered
from tillroll.functions.measures import null_to_zero, ratio, sum_or_zero
from tillroll.functions.text import clean_sentinel, is_blank
from tillroll.functions.times import date_of
from tillroll.operators.ranking import top_rows
from tillroll.operators.repeats import COUNT
from tillroll.operators.skew import repartition_with_counts
from tillroll.orders.records import (
    delivered_counts,
    delivered_orders,
    delivered_pizzas,
    deliveries,
    order_headers,
    with_change_flags,
)
from tillroll.sources.tables import Source, Tables, open_tables


def deliveries_by_runner(spark: SparkSession, source: Source) -> DataFrame:
    """Count delivered orders per courier, omitting couriers with no deliveries."""
    delivered = open_tables(spark, source)["runner_orders"].filter(is_delivered())
    return delivered.groupBy("runner_id").agg(F.count("*").alias("successful_orders"))


def delivered_by_pizza(spark: SparkSession, source: Source) -> DataFrame:
    """Count delivered pizzas per pizza ID. Lines with a null ID form a row with a count of 0."""
    pizzas = delivered_pizzas(open_tables(spark, source), by="pizza_id")
    identified_count = sum_or_zero("pizzas", F.isnotnull("pizza_id"))
    return pizzas.groupBy("pizza_id").agg(identified_count.alias("number_delivered"))


def largest_delivery(spark: SparkSession, source: Source, k: int = 1) -> DataFrame:
    """Return the top ``k`` delivered orders by number of lines with a non-null pizza ID."""
    order_sizes = delivered_orders(open_tables(spark, source)).select(
        "order_id", F.col("identified_pizzas").alias("max_number")
    )
    return top_rows(order_sizes, "max_number", ["order_id"], k)


def changes_as_typed(spark: SparkSession, source: Source) -> DataFrame:
    """Count changed and unchanged delivered pizzas per customer, treating whitespace as a change.

    Pizzas with null exclusions and no extras are excluded from both counts.
    """
    has_exclusions, has_extras = _literal_flags()
    return _count_changes(open_tables(spark, source), has_exclusions | has_extras)


def changed_vs_unchanged(spark: SparkSession, source: Source) -> DataFrame:
    """Count changed and unchanged delivered pizzas per customer; every pizza is counted once."""
    return _count_changes(
        open_tables(spark, source), ~is_blank("exclusions") | ~is_blank("extras")
    )


def both_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Count delivered pizzas with both exclusions and extras; null if nothing was delivered."""
    has_exclusions, has_extras = _literal_flags()
    counts = delivered_counts(
        open_tables(spark, source), both=has_exclusions & has_extras
    )
    return counts.agg(F.sum("both").alias("has_both"))


def delivery_customer_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each customer's deliveries, change counts, most frequent pizza and mean distance."""
    tables = open_tables(spark, source)
    is_changed = (F.col("has_exclusions") | F.col("has_extras")).alias("changed")
    lines = with_change_flags(tables["customer_orders"]).select(
        "order_id", "customer_id", "pizza_id", is_changed
    )
    # Flag one line per trip so that tasks do not need per-order aggregation state.
    trip_window = Window.partitionBy("order_id", "customer_id").orderBy("order_id")
    trip_km = F.when(F.col("is_trip"), F.col("km"))
    subtotals = (
        repartition_with_counts(lines, "order_id")
        .withColumn("is_trip", F.row_number().over(trip_window) == 1)
        .join(deliveries(tables), "order_id")
        .groupBy("customer_id", "pizza_id")
        .agg(
            F.sum(COUNT).alias("pizzas"),
            sum_or_zero(COUNT, F.col("changed")).alias("changed"),
            F.count_if("is_trip").alias("trips"),
            F.sum(trip_km).alias("km"),
            F.count(trip_km).alias("measured_trips"),
        )
    )
    pizza_sort_key = F.when(
        F.isnotnull("pizza_id"), F.struct(-F.col("pizzas"), "pizza_id")
    )
    return subtotals.groupBy("customer_id").agg(
        sum_or_zero("trips").alias("deliveries"),
        sum_or_zero("changed").alias("at_least_one_change"),
        sum_or_zero(F.col("pizzas") - F.col("changed")).alias("no_changes"),
        F.min(pizza_sort_key)["pizza_id"].alias("usual_pizza_id"),
        ratio(F.sum("km"), F.sum("measured_trips"), scale=6, precision=9).alias(
            "avg_distance"
        ),
    )


def top_cancellation_reasons(
    spark: SparkSession, source: Source, k: int = 10
) -> DataFrame:
    """Return the ``k`` most frequent cancellation reasons with their cancelled pizza counts.

    Reasons are trimmed and lowercased before grouping.
    """
    tables = open_tables(spark, source)
    reason_counts = (
        tables["runner_orders"]
        .filter(~is_blank("cancellation"))
        .select("order_id", F.lower(F.trim("cancellation")).alias("reason"))
        .join(order_headers(tables["customer_orders"]), "order_id", "left")
        .groupBy("reason")
        .agg(
            F.count("*").alias("cancelled_orders"),
            sum_or_zero("pizzas").alias("pizzas_lost"),
        )
    )
    rank_window = Window.orderBy(F.desc("cancelled_orders"), "reason")
    return top_rows(reason_counts, "cancelled_orders", ["reason"], k).select(
        "reason",
        F.row_number().over(rank_window).alias("reason_rank"),
        "cancelled_orders",
        "pizzas_lost",
    )


def daily_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each day's order volume, delivered and changed pizzas, and largest delivery."""
    tables = open_tables(spark, source)
    has_exclusions = F.col("has_exclusions")
    has_extras = F.col("has_extras")
    daily_orders = (
        with_change_flags(tables["customer_orders"])
        .groupBy("order_id", date_of("order_time").alias("order_date"))
        .agg(
            F.count("*").alias("lines"),
            F.count_if(has_exclusions | has_extras).alias("changed"),
            F.count_if(has_exclusions & has_extras).alias("both"),
        )
    )
    outcomes = tables["runner_orders"].select(
        "order_id", is_delivered().alias("delivered")
    )
    was_delivered = F.col("delivered")
    return (
        daily_orders.join(outcomes, "order_id", "left")
        .groupBy("order_date")
        .agg(
            sum_or_zero("lines").alias("pizzas"),
            F.count("*").alias("order_count"),
            sum_or_zero("lines", was_delivered).alias("delivered_pizzas"),
            sum_or_zero("changed", was_delivered).alias("changed_pizzas"),
            sum_or_zero("both", was_delivered).alias("both_changes"),
            null_to_zero(F.max(F.when(was_delivered, F.col("lines")))).alias(
                "largest_delivery"
            ),
        )
    )


def _literal_flags() -> tuple[Column, Column]:
    """Build change flags where whitespace counts as a change and null exclusions yield null."""
    return (
        clean_sentinel("exclusions") != "",
        clean_sentinel("extras", fill_null=True) != "",
    )


def _count_changes(tables: Tables, is_changed: Column) -> DataFrame:
    return (
        delivered_counts(tables, "customer_id", changed=is_changed, plain=~is_changed)
        .groupBy("customer_id")
        .agg(
            F.sum("changed").alias("at_least_one_change"),
            F.sum("plain").alias("no_changes"),
        )
    )
