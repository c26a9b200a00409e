"""Customer spend and visit frequency metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.measures import from_hundredths, sum_or_zero
from tillroll.loyalty.points import STANDARD_SCHEME
from tillroll.loyalty.sales import (
    is_before_joining,
    cents_spent,
    priced_sales,
    shared_sales,
    with_menu,
)
from tillroll.operators.ranking import top_per_group, with_global_rank
from tillroll.operators.repeats import has_counts, weight
from tillroll.sources.outputs import materialize
from tillroll.sources.tables import Source, open_tables


def total_spend(spark: SparkSession, source: Source) -> DataFrame:
    """Return total spend on menu products per customer. Null customer IDs form one row."""
    sales = priced_sales(open_tables(spark, source), shared=True)
    total_spent = from_hundredths(cents_spent(sales))
    return sales.groupBy("customer_id").agg(total_spent.alias("total_spent"))


def visit_days(spark: SparkSession, source: Source) -> DataFrame:
    """Count the distinct order dates per customer."""
    sales = shared_sales(open_tables(spark, source))
    return sales.groupBy("customer_id").agg(
        F.count_distinct("order_date").alias("visit_count")
    )


def customer_value_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all customers by spend, with visit count, recency and cumulative share of revenue.

    Recency is relative to the latest sale in the data. Customers tied on spend get the same rank
    and cumulative share.
    """
    customers = materialize(
        priced_sales(open_tables(spark, source))
        .dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(
            sum_or_zero("cents").alias("cents"),
            F.count_distinct("order_date").alias("visit_count"),
            F.max("order_date").alias("last_visit"),
        ),
        "customer-value",
    )
    as_of_date = customers.agg(F.max("last_visit")).scalar()
    total_revenue = customers.agg(F.sum("cents")).scalar()
    return with_global_rank(customers, "cents", descending=True).select(
        "customer_id",
        from_hundredths("cents").alias("total_spent"),
        "visit_count",
        F.datediff(as_of_date, "last_visit").alias("days_since_visit"),
        F.col("rank").alias("spend_rank"),
        F.try_divide("running_value", total_revenue).alias("cumulative_share"),
    )


def customer_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return join date, visits, spend, points and favourite item per non-null customer ID."""
    tables = open_tables(spark, source)
    customer_sales = shared_sales(tables).dropna(subset="customer_id")
    sales = with_menu(customer_sales, tables["menu"], keep_unknown=True)
    points = F.sum(STANDARD_SCHEME.hundredths() * weight(sales))
    cents_before_joining = F.sum(F.when(is_before_joining(), F.col("cents")))
    totals = (
        sales.groupBy("customer_id", "order_date")
        .agg(cents_spent(sales).alias("cents"), points.alias("points"))
        .join(tables["members"], "customer_id", "left")
        .groupBy("customer_id", "join_date")
        .agg(
            F.count("order_date").alias("visit_count"),
            from_hundredths(F.sum("cents")).alias("total_spent"),
            from_hundredths(F.sum("points")).alias("total_points"),
            from_hundredths(cents_before_joining).alias("spent_before_joining"),
        )
    )
    if has_counts(sales):
        # With pre-aggregated sales, no shuffle separates the totals from the favourites.
        # Materialize the totals so that a single task does not need memory for both.
        totals = materialize(totals, "customer-totals")
    product_counts = (
        sales.dropna(subset="product_name")
        .groupBy("customer_id", "product_name")
        .agg(F.sum(weight(sales)).alias("count"))
    )
    favourites = top_per_group(
        product_counts, ["customer_id"], [F.desc("count"), "product_name"]
    ).select("customer_id", F.col("product_name").alias("favourite_item"))
    return totals.join(favourites, "customer_id", "left")
