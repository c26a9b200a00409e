"""Purchases before and after the day a customer joined the loyalty scheme."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.measures import (
    from_hundredths,
    null_to_zero,
    percent,
    sum_or_zero,
)
from tillroll.loyalty.sales import (
    MEMBERSHIP,
    is_member_sale,
    is_before_joining,
    days_since_joining,
    priced_sales,
    priced_visits,
    shared_sales,
    with_menu,
)
from tillroll.operators.milestones import flag_since, nearest_to_milestone, rank_since
from tillroll.operators.repeats import has_counts
from tillroll.operators.skew import bucket_count, sort_skewed
from tillroll.sources.tables import Source, open_tables

_LEDGER_COLUMNS = ("customer_id", "order_date", "product_name", "price")


def first_item_as_member(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first item each member bought on or after their join date.

    Ties on the same day are broken by the lowest product id.
    """
    tables = open_tables(spark, source)
    first_purchases = nearest_to_milestone(
        shared_sales(tables),
        tables["members"],
        MEMBERSHIP,
        direction="forward",
        inclusive=True,
        tie_break=[F.asc_nulls_last("product_id")],
    )
    return with_menu(first_purchases, tables["menu"]).select(
        "customer_id", "product_name"
    )


def last_items_before_joining(spark: SparkSession, source: Source) -> DataFrame:
    """Return all menu items each member bought on their last visit before joining."""
    tables = open_tables(spark, source)
    last_purchases = nearest_to_milestone(
        shared_sales(tables),
        tables["members"],
        MEMBERSHIP,
        direction="backward",
        inclusive=False,
    )
    return with_menu(last_purchases, tables["menu"]).select(
        "customer_id", "product_name"
    )


def purchases_before_joining(spark: SparkSession, source: Source) -> DataFrame:
    """Return each member's item count and total spend before joining."""
    tables = open_tables(spark, source)
    return (
        priced_visits(tables)
        .join(tables["members"], "customer_id")
        .filter(is_before_joining())
        .groupBy("customer_id")
        .agg(
            F.sum("items").alias("total_items"),
            from_hundredths(F.sum("cents")).alias("total_amount"),
        )
    )


def spend_before_joining(spark: SparkSession, source: Source) -> DataFrame:
    """Return each member's total spend before joining."""
    return purchases_before_joining(spark, source).drop("total_items")


def member_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Return all sales sorted by customer and date, flagged ``Y`` if made as a member."""
    tables = open_tables(spark, source)
    sales = shared_sales(tables)
    flagged = flag_since(sales, tables["members"], MEMBERSHIP, "is_member")
    status = _member_status(F.col("is_member"))
    ledger = with_menu(flagged, tables["menu"]).select(*_LEDGER_COLUMNS, status)
    # Duplicate rows expanded from pre-aggregated sales compress so well that Spark would otherwise
    # sort millions of them in a single task.
    num_tasks = bucket_count(tables["restaurant_sales"]) if has_counts(sales) else None
    return sort_skewed(ledger, "customer_id", "order_date", tasks=num_tasks)


def ranked_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Return the member ledger with each member's visits since joining ranked from 1."""
    tables = open_tables(spark, source)
    sales = priced_sales(tables, shared=True).drop("product_name", "price", "cents")
    ranked = with_menu(
        rank_since(sales, tables["members"], MEMBERSHIP, "ranking"), tables["menu"]
    )
    return ranked.select(
        *_LEDGER_COLUMNS, _member_status(F.isnotnull("ranking")), "ranking"
    )


def membership_before_after(
    spark: SparkSession, source: Source, days: int = 30
) -> DataFrame:
    """Compare each member's visits and spend in ``days``-day windows before and after joining.

    Also includes totals for all purchases before joining. Members with no purchases get zeros.
    """
    tables = open_tables(spark, source)
    in_pre_period = days_since_joining().between(-days, -1)
    in_post_period = days_since_joining().between(0, days - 1)
    return (
        tables["members"]
        .dropna(subset="join_date")
        .join(priced_visits(tables), "customer_id", "left")
        .groupBy("customer_id", "join_date")
        .agg(
            sum_or_zero("items", is_before_joining()).alias("items_before"),
            from_hundredths(sum_or_zero("cents", is_before_joining())).alias(
                "spent_before"
            ),
            F.count_if(in_pre_period).alias("visits_prior"),
            from_hundredths(sum_or_zero("cents", in_pre_period)).alias("spent_prior"),
            F.count_if(in_post_period).alias("visits_after"),
            from_hundredths(sum_or_zero("cents", in_post_period)).alias("spent_after"),
        )
    )


def member_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Return the percentage of each monthly cohort active in its join month and each later month."""
    tables = open_tables(spark, source)
    sales = tables["restaurant_sales"].withColumn(
        "month", F.trunc("order_date", "month")
    )
    members = tables["members"].withColumn(
        "cohort_month", F.trunc("join_date", "month")
    )
    month_offset = F.months_between("month", "cohort_month").cast("int")
    active_counts = (
        sales.groupBy("customer_id", "month")
        .agg(F.max("order_date").alias("order_date"))
        .join(members, "customer_id")
        .filter(is_member_sale())
        .groupBy("cohort_month", month_offset.alias("months_since_joining"))
        .agg(F.count("*").alias("active_members"))
    )
    all_offsets = F.when(month_offset >= 0, F.sequence(F.lit(0), month_offset))
    cohort_spine = (
        members.groupBy("cohort_month")
        .agg(F.count("*").alias("cohort_size"))
        .withColumn("month", F.trunc(sales.agg(F.max("order_date")).scalar(), "month"))
        .select(
            "cohort_month",
            F.explode(all_offsets).alias("months_since_joining"),
            "cohort_size",
        )
    )
    return (
        cohort_spine.join(
            active_counts, ["cohort_month", "months_since_joining"], "left"
        )
        .withColumn("active_members", null_to_zero("active_members"))
        .withColumn("retention_percent", percent("active_members", "cohort_size"))
    )


def _member_status(is_member: Column) -> Column:
    return F.when(is_member, "Y").otherwise("N").alias("member_status")
