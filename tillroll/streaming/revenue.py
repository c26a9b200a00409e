"""Streaming aggregation of revenue from delivered pizzas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.fulfilment import is_delivered
from tillroll.functions.times import date_of
from tillroll.operators.skew import skew_join
from tillroll.pricing.tariff import STANDARD_TARIFF
from tillroll.sources.feeds import AVAILABLE_NOW, Pace, run_stream
from tillroll.sources.files import Location
from tillroll.sources.outputs import output_folder
from tillroll.sources.store import KeyedTable, Store, Transaction
from tillroll.sources.tables import Source, open_tables

DELIVERED_REVENUE = KeyedTable(
    "delivered_revenue",
    keys=("order_date",),
    columns="order_date date, delivered_pizzas bigint, revenue bigint",
    additive=True,
)
WAITING_LINES = KeyedTable(
    "waiting_lines",
    keys=("order_id", "order_date"),
    columns="order_id bigint, order_date date, pizzas bigint, revenue bigint",
)

_DELIVERED_ORDERS = KeyedTable(
    "delivered_orders", keys=("order_id",), columns="order_id bigint"
)


def stream_delivered_revenue(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain daily revenue by joining order lines to dispatches, regardless of arrival order.

    A stream-stream join without a time bound would keep every line in state indefinitely. Instead,
    pending lines are stored as one subtotal per order and day until the order is delivered.
    """
    tables = open_tables(spark, source)
    prices = STANDARD_TARIFF.price_list(tables["pizza_names"])
    lines = skew_join(
        tables.stream("customer_orders", pace.files_per_batch), prices, "pizza_id"
    )
    delivered = tables.stream("runner_orders", pace.files_per_batch).filter(
        is_delivered()
    )
    events = lines.select(
        "order_id",
        date_of("order_time").alias("order_date"),
        "price",
        F.lit(True).alias("is_line"),
    ).unionByName(
        delivered.select("order_id", F.lit(False).alias("is_line")),
        allowMissingColumns=True,
    )
    store = Store(spark, output_folder(spark, output, "delivered-revenue"))
    run_stream(events, store, _book_delivered_lines, pace)
    return store.read(DELIVERED_REVENUE)


def _book_delivered_lines(transaction: Transaction, events: DataFrame) -> None:
    """Record revenue from the new and pending lines of this batch's orders delivered so far."""
    batch_totals = transaction.cache(
        events.groupBy("order_id", "order_date", "is_line").agg(
            F.count("*").alias("pizzas"), F.sum("price").alias("revenue")
        )
    )
    order_ids = batch_totals.select("order_id")
    newly_delivered = batch_totals.filter(~F.col("is_line")).select("order_id")
    delivered = transaction.lookup(_DELIVERED_ORDERS, order_ids).union(newly_delivered)
    pending = transaction.lookup(WAITING_LINES, order_ids).withColumn(
        "was_waiting", F.lit(True)
    )
    lines = transaction.cache(
        pending.unionByName(batch_totals.filter("is_line"), allowMissingColumns=True)
        .groupBy("order_id", "order_date")
        .agg(
            F.sum("pizzas").alias("pizzas"),
            F.sum("revenue").alias("revenue"),
            F.bool_or("was_waiting").alias("was_waiting"),
        )
        .join(delivered.withColumn("settled", F.lit(True)), "order_id", "left")
    )
    settled = F.isnotnull("settled")
    increments = (
        lines.filter(settled)
        .groupBy("order_date")
        .agg(
            F.sum("pizzas").alias("delivered_pizzas"), F.sum("revenue").alias("revenue")
        )
    )
    transaction.upsert(DELIVERED_REVENUE, increments)
    transaction.upsert(_DELIVERED_ORDERS, newly_delivered)
    transaction.upsert(
        WAITING_LINES, lines.filter(~settled | F.col("was_waiting")), remove=settled
    )
