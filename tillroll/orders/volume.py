"""Order volume metrics. Cancelled orders are included because they still represent demand."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.times import WEEKDAYS, weekday_name
from tillroll.operators.skew import skew_join
from tillroll.operators.volumes import volume_by
from tillroll.sources.tables import Source, open_tables


def pizza_count(spark: SparkSession, source: Source) -> DataFrame:
    """Count the pizzas ordered."""
    return open_tables(spark, source)["customer_orders"].agg(
        F.count("*").alias("total_pizzas")
    )


def order_count(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct orders."""
    lines = open_tables(spark, source)["customer_orders"]
    return lines.agg(F.count_distinct("order_id").alias("no_of_unique_order"))


def customer_pizza_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Count pizzas ordered per customer and pizza name. Null names get a count of 0."""
    tables = open_tables(spark, source)
    return (
        skew_join(tables["customer_orders"], tables["pizza_names"], "pizza_id")
        .groupBy("customer_id", "pizza_name")
        .agg(F.count("pizza_name").alias("order_count"))
        .orderBy("customer_id")
    )


def hourly_volume(spark: SparkSession, source: Source) -> DataFrame:
    """Count pizzas with a non-null ID per hour of day, omitting hours with no order lines."""
    lines = open_tables(spark, source)["customer_orders"]
    num_pizzas = F.count("pizza_id").alias("pizza_count")
    return volume_by(lines, "order_time", "hour_of_day", num_pizzas).orderBy(
        "hour_of_day"
    )


def weekday_pizzas(spark: SparkSession, source: Source) -> DataFrame:
    """Count pizzas ordered per day of the week."""
    lines = open_tables(spark, source)["customer_orders"]
    return volume_by(
        lines, "order_time", "day_of_week", F.count("*").alias("order_count")
    )


def weekday_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct orders per day of the week."""
    lines = open_tables(spark, source)["customer_orders"]
    num_orders = F.count_distinct("order_id").alias("order_count")
    return volume_by(lines, "order_time", "day_of_week", num_orders)


def weekday_hour_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Build a zero-filled staffing grid of pizza and order counts for every weekday and hour.

    Rows with a null hour are weekday subtotals, which count each order once.
    """
    group_cols = ["weekday", "hour_of_day"]
    counts = (
        open_tables(spark, source)["customer_orders"]
        .dropna(subset="order_time")
        .withColumns(
            {"weekday": F.weekday("order_time"), "hour_of_day": F.hour("order_time")}
        )
        .groupingSets([group_cols, ["weekday"]], *group_cols)
        .agg(
            F.count("*").alias("pizzas"),
            F.count_distinct("order_id").alias("order_count"),
        )
    )
    zero_grid = spark.range(len(WEEKDAYS), numPartitions=1).select(
        F.col("id").alias("weekday"),
        F.explode(F.lit([*range(24), None])).alias("hour_of_day"),
        F.lit(0).alias("pizzas"),
        F.lit(0).alias("order_count"),
    )
    return (
        counts.unionByName(zero_grid)
        .groupBy(weekday_name("weekday").alias("day_of_week"), "hour_of_day")
        .agg(F.sum("pizzas").alias("pizzas"), F.sum("order_count").alias("order_count"))
    )
