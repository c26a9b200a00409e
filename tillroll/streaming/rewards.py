"""Streaming aggregation of loyalty points."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.measures import from_hundredths, sum_or_zero
from tillroll.loyalty.points import STANDARD_SCHEME
from tillroll.loyalty.sales import is_member_sale, with_menu
from tillroll.sources.feeds import AVAILABLE_NOW, Pace, run_stream
from tillroll.sources.files import Location
from tillroll.sources.outputs import output_folder
from tillroll.sources.store import KeyedTable, Store, Transaction
from tillroll.sources.tables import Source, open_tables

LOYALTY_POINTS = KeyedTable(
    "loyalty_points",
    keys=("customer_id",),
    columns="customer_id string, items_bought bigint, total_points decimal(18,2), "
    "member_points decimal(18,2)",
    additive=True,
)


def stream_loyalty_points(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each customer's total points and points earned as a member.

    Each sale is scored once, using the ``menu`` and ``members`` tables as of job start.
    """
    tables = open_tables(spark, source)
    sales = tables.stream("restaurant_sales", pace.files_per_batch).dropna(
        subset="customer_id"
    )
    scored_sales = with_menu(sales, tables["menu"]).select(
        "customer_id", "order_date", STANDARD_SCHEME.hundredths().alias("points")
    )
    store = Store(spark, output_folder(spark, output, "loyalty-points"))
    run_stream(
        scored_sales, store, partial(_add_points, members=tables["members"]), pace
    )
    return store.read(LOYALTY_POINTS)


def _add_points(transaction: Transaction, sales: DataFrame, members: DataFrame) -> None:
    """Add a batch's points, pre-aggregating by day to limit join skew from shared loyalty cards."""
    increments = (
        sales.groupBy("customer_id", "order_date")
        .agg(F.count("*").alias("items"), F.sum("points").alias("points"))
        .join(members, "customer_id", "left")
        .groupBy("customer_id")
        .agg(
            F.sum("items").alias("items_bought"),
            from_hundredths(sum_or_zero("points")).alias("total_points"),
            from_hundredths(sum_or_zero("points", is_member_sale())).alias(
                "member_points"
            ),
        )
    )
    transaction.upsert(LOYALTY_POINTS, increments)
