"""Running spend, visit and points totals for every restaurant customer."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.measures import from_hundredths, sum_or_zero
from tillroll.loyalty.points import STANDARD_SCHEME
from tillroll.loyalty.sales import with_menu
from tillroll.sources.feeds import AVAILABLE_NOW, Pace, run_stream
from tillroll.sources.files import Location
from tillroll.sources.outputs import output_folder
from tillroll.sources.store import KeyedTable, Store, Transaction
from tillroll.sources.tables import Source, open_tables

CUSTOMER_TOTALS = KeyedTable(
    "customer_totals",
    keys=("customer_id",),
    columns="customer_id string, items_bought bigint, visit_count bigint, last_visit date, "
    "total_spent decimal(18,2), total_points decimal(18,2)",
    additive=True,
    largest=("last_visit",),
)
# One day's sales can span several batches, so track counted visits to avoid double counting.
_COUNTED_VISITS = KeyedTable(
    "counted_visits",
    keys=("order_date", "customer_id"),
    columns="order_date date, customer_id string",
)


def add_sales(transaction: Transaction, sales: DataFrame, menu: DataFrame) -> None:
    """Add a batch of sales to the customer totals. Unknown products contribute zero spend."""
    visits_df = (
        with_menu(sales.dropna(subset="customer_id"), menu, keep_unknown=True)
        .groupBy("customer_id", "order_date")
        .agg(
            F.count("*").alias("items"),
            F.sum("cents").alias("cents"),
            F.sum(STANDARD_SCHEME.hundredths()).alias("points"),
        )
    )
    increments_df = (
        transaction.mark_new(_COUNTED_VISITS, visits_df)
        .groupBy("customer_id")
        .agg(
            F.sum("items").alias("items_bought"),
            F.count_if(F.col("is_new") & F.isnotnull("order_date")).alias(
                "visit_count"
            ),
            F.max("order_date").alias("last_visit"),
            from_hundredths(sum_or_zero("cents")).alias("total_spent"),
            from_hundredths(sum_or_zero("points")).alias("total_points"),
        )
    )
    transaction.upsert(CUSTOMER_TOTALS, increments_df)


def refresh_customer_totals(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Process sales files added since the last run and return the updated customer totals."""
    tables = open_tables(spark, source)
    sales_stream = tables.stream("restaurant_sales", pace.files_per_batch)
    store = Store(spark, output_folder(spark, output, "customer-totals"))
    process_batch = partial(add_sales, menu=tables["menu"])
    run_stream(
        sales_stream,
        store,
        process_batch,
        pace,
        backlog_order=F.unix_date("order_date"),
    )
    return store.read(CUSTOMER_TOTALS)
