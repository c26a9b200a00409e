"""Distance, duration and speed of delivered orders."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.measures import (
    from_hundredths,
    ratio,
    to_hundredths,
    weighted_mean,
)
from tillroll.functions.times import date_of
from tillroll.operators.ranking import percentiles
from tillroll.orders.records import delivered_pizzas, deliveries
from tillroll.sources.tables import Source, open_tables

PERCENTILES = {"p50_minutes": 0.5, "p90_minutes": 0.9, "p99_minutes": 0.99}


def has_valid_measurements() -> Column:
    """Return whether a delivery has a valid pickup time and a positive distance and duration."""
    return F.isnotnull("pickup_at") & (F.col("km") > 0) & (F.col("minutes") > 0)


def distance_per_pizza(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean delivery distance per customer, weighted by pizza count."""
    pizzas_df = delivered_pizzas(open_tables(spark, source), by="customer_id")
    return _mean_distance(pizzas_df, weight=F.col("pizzas"))


def distance_per_order(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean delivery distance per customer, counting each order once."""
    tables = open_tables(spark, source)
    orders_df = tables["customer_orders"].select("order_id", "customer_id").distinct()
    return _mean_distance(
        orders_df.join(deliveries(tables), "order_id"), weight=F.lit(1)
    )


def duration_range(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the difference between the longest and shortest delivery times, in minutes."""
    range_minutes = F.max("minutes") - F.min("minutes")
    return deliveries(open_tables(spark, source)).agg(
        range_minutes.alias("largest_difference")
    )


def delivery_speed(spark: SparkSession, source: Source) -> DataFrame:
    """Return each delivery's speed in km/h, ordered by courier; null if it cannot be computed."""
    speed = from_hundredths(ratio(to_hundredths("km") * 60, "minutes", scale=0))
    return (
        deliveries(open_tables(spark, source))
        .orderBy("runner_id", "order_id")
        .select("runner_id", "order_id", speed.alias("speed"))
    )


def courier_speed_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each courier's monthly speed and the change from their previous active month."""
    speed = ratio(F.sum("km") * 60, F.sum(F.col("minutes").cast("decimal(28,0)")))
    previous_speed = F.lag("speed").over(
        Window.partitionBy("runner_id").orderBy("pickup_month")
    )
    # Trips with invalid measurements are grouped under a null month and dropped after aggregation,
    # because filtering them first would parse the text twice.
    month = F.when(has_valid_measurements(), F.trunc(date_of("pickup_at"), "month"))
    return (
        deliveries(open_tables(spark, source))
        .dropna(subset="runner_id")
        .withColumn("pickup_month", month)
        .groupBy("runner_id", "pickup_month")
        .agg(F.count("pickup_month").alias("trips"), speed.alias("speed"))
        .filter(F.col("trips") > 0)
        .withColumn(
            "speed_change", (F.col("speed") - previous_speed).cast("decimal(18,2)")
        )
    )


def delivery_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each courier's median, 90th and 99th percentile delivery time in minutes."""
    trips_df = deliveries(open_tables(spark, source)).dropna(subset="runner_id")
    percentiles_df = percentiles(trips_df, "runner_id", "minutes", PERCENTILES)
    return percentiles_df.withColumnRenamed("count", "trips")


def _mean_distance(trips_df: DataFrame, weight: Column) -> DataFrame:
    avg_distance = weighted_mean(F.col("km"), weight, scale=6, precision=9).alias(
        "avg_distance"
    )
    return trips_df.groupBy("customer_id").agg(avg_distance)
