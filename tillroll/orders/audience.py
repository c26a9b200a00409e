"""Approximate distinct delivery customers for any period, using daily HyperLogLog sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.times import date_of
from tillroll.operators.volumes import group_by_period
from tillroll.sources.files import Location
from tillroll.sources.outputs import output_folder, publish
from tillroll.sources.tables import Source, open_tables

# 2^14 HyperLogLog registers: at most 16 KB per day, with a standard error of 0.8%.
SKETCH_BITS = 14


def build_daily_sketches(lines: DataFrame) -> DataFrame:
    """Compute a daily line count and customer sketch from order lines with a known customer."""
    return (
        lines.dropna(subset=["customer_id", "order_time"])
        .groupBy(date_of("order_time").alias("order_date"))
        .agg(
            F.count("*").alias("pizzas"),
            F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"),
        )
    )


def customers_by_period(sketches: DataFrame) -> DataFrame:
    """Merge any set of daily sketches into daily, monthly and overall estimates."""
    return group_by_period(sketches, "order_date").agg(
        F.sum("pizzas").alias("pizzas"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"),
    )


def active_customers(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Estimate the distinct customers per day, per month and overall.

    The daily sketches are stored as ``customer_sketches``. Longer periods are computed from the
    sketches alone, so other periods can be queried later without rescanning the orders.
    """
    lines = open_tables(spark, source)["customer_orders"]
    output_dir = output_folder(spark, output, "active-customers")
    return customers_by_period(
        publish(build_daily_sketches(lines), output_dir, "customer_sketches")
    )
