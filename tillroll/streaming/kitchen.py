"""Streaming aggregations of order volume and topping usage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.times import date_of, hour_start
from tillroll.ingredients.recipes import explode_portions
from tillroll.operators.skew import skew_join
from tillroll.orders.records import parse_lines
from tillroll.sources.feeds import AVAILABLE_NOW, Pace, run_stream
from tillroll.sources.files import Location
from tillroll.sources.outputs import output_folder
from tillroll.sources.store import KeyedTable, Store, Transaction
from tillroll.sources.tables import Source, open_tables

HOURLY_VOLUME = KeyedTable(
    "hourly_volume",
    keys=("hour_start",),
    columns="hour_start timestamp_ntz, pizzas bigint, order_count bigint",
    additive=True,
)
TOPPING_USAGE = KeyedTable(
    "topping_usage",
    keys=("period_start", "topping_id"),
    columns="period_start timestamp_ntz, topping_id bigint, portions bigint",
    additive=True,
)

_COUNTED_ORDERS = KeyedTable(
    "counted_orders",
    keys=("order_date", "hour_start", "order_id"),
    columns="order_date date, hour_start timestamp_ntz, order_id bigint",
)


def stream_hourly_volume(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the pizza count and exact distinct order count per clock hour."""
    lines = (
        open_tables(spark, source)
        .stream("customer_orders", pace.files_per_batch)
        .dropna(subset="order_time")
        .select(hour_start("order_time").alias("hour_start"), "order_id")
    )
    store = Store(spark, output_folder(spark, output, "hourly-volume"))
    run_stream(lines, store, _update_hourly_volume, pace)
    return store.read(HOURLY_VOLUME)


def stream_topping_usage(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain portions ordered per topping in one-hour windows that slide every 15 minutes."""
    tables = open_tables(spark, source)
    lines = parse_lines(tables.stream("customer_orders", pace.files_per_batch))
    portions = skew_join(
        explode_portions(lines, tables), tables["pizza_toppings"], "topping_id"
    )
    store = Store(spark, output_folder(spark, output, "topping-usage"))
    run_stream(
        portions.select("order_time", "topping_id"), store, _update_topping_usage, pace
    )
    return store.read(TOPPING_USAGE)


def _update_topping_usage(transaction: Transaction, used: DataFrame) -> None:
    """Pre-aggregate portions per 15 minutes, then add each count to its four sliding windows."""
    increments = (
        used.groupBy(F.window("order_time", "15 minutes"), "topping_id")
        .count()
        .select(F.col("window.start").alias("quarter"), "topping_id", "count")
        .groupBy(F.window("quarter", "60 minutes", "15 minutes"), "topping_id")
        .agg(F.sum("count").alias("portions"))
        .withColumn("period_start", F.col("window.start"))
    )
    transaction.upsert(TOPPING_USAGE, increments)


def _update_hourly_volume(transaction: Transaction, lines: DataFrame) -> None:
    orders = lines.groupBy(
        date_of("hour_start").alias("order_date"), "hour_start", "order_id"
    )
    increments = (
        transaction.mark_new(_COUNTED_ORDERS, orders.count())
        .groupBy("hour_start")
        .agg(F.sum("count").alias("pizzas"), F.count_if("is_new").alias("order_count"))
    )
    transaction.upsert(HOURLY_VOLUME, increments)
