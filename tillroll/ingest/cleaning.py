"""Typed copies of the order tables, for tools that cannot parse the free-text fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.fulfilment import dispatch_status, is_delivered, is_picked_up
from tillroll.functions.measures import null_to_zero
from tillroll.functions.parsing import MEASURE_TYPE, count_bad_tokens
from tillroll.functions.text import blank_to_null, is_blank
from tillroll.functions.times import minutes_between
from tillroll.orders.records import order_headers, parse_dispatches, parse_lines
from tillroll.sources.files import Location
from tillroll.sources.outputs import materialize, output_folder, publish
from tillroll.sources.tables import Source, open_tables

_RAW_COLUMN_BY_PARSED = {
    "pickup_at": "pickup_time",
    "km": "distance",
    "minutes": "duration",
}


def clean_order_lines(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Parse topping lists into arrays and write all order lines to ``clean_order_lines``.

    Lines with invalid id tokens are also written to ``order_lines_review`` with their raw values.
    """
    raw = open_tables(spark, source)["customer_orders"]
    bad_count = count_bad_tokens("exclusions", "exclusion_ids") + count_bad_tokens(
        "extras", "extra_ids"
    )
    lines = materialize(
        parse_lines(raw).withColumn("bad_tokens", bad_count), "typed-lines"
    )
    folder = output_folder(spark, output, "clean-lines")
    invalid = lines.filter(F.col("bad_tokens") > 0).select(*raw.columns, "bad_tokens")
    publish(invalid, folder, "order_lines_review")
    return publish(lines.drop("exclusions", "extras"), folder, "clean_order_lines")


def clean_dispatches(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Write all dispatches to ``clean_dispatches`` with parsed values and fulfilment flags.

    Rows with unparseable fields are also written to ``dispatches_review`` with their raw values.
    """
    raw = open_tables(spark, source)["runner_orders"]
    parse_error_count = sum(
        (F.isnull(parsed_col) & ~is_blank(raw_col)).cast("int")
        for parsed_col, raw_col in _RAW_COLUMN_BY_PARSED.items()
    )
    parsed = parse_dispatches(raw).withColumn("unreadable_fields", parse_error_count)
    dispatches = materialize(parsed, "typed-dispatches")
    folder = output_folder(spark, output, "clean-dispatches")
    invalid = dispatches.filter(F.col("unreadable_fields") > 0)
    publish(
        invalid.select(*raw.columns, "unreadable_fields"), folder, "dispatches_review"
    )
    cleaned = dispatches.select(
        "order_id",
        "runner_id",
        "pickup_at",
        F.col("km").cast(MEASURE_TYPE),
        "minutes",
        blank_to_null("cancellation").alias("cancellation"),
        is_picked_up().alias("is_picked_up"),
        is_delivered().alias("is_delivered"),
        "unreadable_fields",
    )
    return publish(cleaned, folder, "clean_dispatches")


def order_facts(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Write the ``order_facts`` table, with one row per order found in either order table.

    An order without a dispatch has the status ``undispatched``; one without lines has 0 pizzas.
    """
    tables = open_tables(spark, source)
    dispatches = parse_dispatches(tables["runner_orders"]).withColumn(
        "status", dispatch_status()
    )
    orders = order_headers(tables["customer_orders"]).join(
        dispatches, "order_id", "full"
    )
    facts = orders.select(
        "order_id",
        "customer_id",
        "ordered_at",
        null_to_zero("pizzas").alias("pizzas"),
        "runner_id",
        F.coalesce("status", F.lit("undispatched")).alias("status"),
        minutes_between("ordered_at", "pickup_at").alias("pickup_minutes"),
        F.col("km").cast(MEASURE_TYPE),
        "minutes",
    )
    return publish(facts, output_folder(spark, output, "order-facts"), "order_facts")
