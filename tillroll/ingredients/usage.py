"""Topping usage and demand, measured in portions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.fulfilment import is_picked_up
from tillroll.functions.measures import null_to_zero
from tillroll.functions.times import date_of
from tillroll.ingredients.labels import get_shared_lines
from tillroll.ingredients.recipes import explode_portions
from tillroll.operators.repeats import weight
from tillroll.orders.records import delivered_lines, parse_lines
from tillroll.sources.outputs import materialize
from tillroll.sources.tables import Source, Tables, open_tables


def pooled_ingredient_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Count portions per topping in picked-up orders, applying exclusions to the whole order."""
    tables = open_tables(spark, source)
    lines = get_shared_lines(tables) or tables["customer_orders"]
    position = F.col("place")
    exclusion_count = F.size("exclusion_ids")
    exploded_ids = F.posexplode(
        F.concat(F.array("pizza_id"), "exclusion_ids", "extra_ids")
    )
    order_window = Window.partitionBy("order_id")
    # Each aggregated pizza or extra row is treated as `count` lines containing only that item.
    item_counts = (
        parse_lines(lines)
        .select("*", exploded_ids.alias("place", "id"))
        .groupBy(
            "order_id",
            F.when(position == 0, F.col("id")).alias("pizza_id"),
            F.when(position.between(1, exclusion_count), F.col("id")).alias("excluded"),
            F.when(position > exclusion_count, F.col("id")).alias("added"),
        )
        .agg(F.sum(weight(lines)).alias("count"))
        .join(tables["runner_orders"].filter(is_picked_up()), "order_id", "left_semi")
        .withColumn("exclusion_ids", F.collect_list("excluded").over(order_window))
        .withColumn("extra_ids", F.array("added"))
    )
    return _aggregate_topping_usage(item_counts, tables, F.sum("count"))


def ingredient_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Count portions per topping in delivered pizzas, applying exclusions and extras per pizza."""
    tables = open_tables(spark, source)
    return _aggregate_topping_usage(delivered_lines(tables), tables, F.count("*"))


def daily_topping_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Count delivered portions per topping and day, with a trailing seven-day total.

    Days with no usage are filled with 0 to give purchasing a continuous time series.
    """
    tables = open_tables(spark, source)
    lines = delivered_lines(tables).dropna(subset="order_time")
    dated_lines = lines.withColumn("order_date", date_of("order_time"))
    daily_usage = materialize(
        explode_portions(dated_lines, tables)
        .groupBy("topping_id", "order_date")
        .count(),
        "daily-portions",
    )
    date_spine = daily_usage.agg(
        F.sequence(F.min("order_date"), F.max("order_date"))
    ).scalar()
    window_7d = (
        Window.partitionBy("topping_id").orderBy("order_date").rowsBetween(-6, 0)
    )
    return (
        tables["pizza_toppings"]
        .select("topping_id", date_spine.alias("days"))
        .select("topping_id", F.explode("days").alias("order_date"))
        .join(daily_usage, ["topping_id", "order_date"], "left")
        .select("topping_id", "order_date", null_to_zero("count").alias("portions"))
        .withColumn("portions_7d", F.sum("portions").over(window_7d))
    )


def _aggregate_topping_usage(
    lines: DataFrame, tables: Tables, count_expr: Column
) -> DataFrame:
    return (
        explode_portions(lines, tables)
        .groupBy("topping_id")
        .agg(count_expr.alias("total_count"))
        .join(tables["pizza_toppings"], "topping_id")
        .orderBy(F.desc("total_count"), "topping_id")
        .select("topping_name", "total_count")
    )
