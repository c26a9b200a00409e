"""Revenue and profit on a picked-up or delivered basis.

*Picked up* includes every order a courier collected, even if it was later cancelled. *Delivered*
excludes cancelled orders. Order lines count towards revenue only if their pizza is in
``pizza_names``; a dispatch incurs its distance cost even if its order has no lines.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.fulfilment import is_delivered, is_picked_up
from tillroll.functions.measures import sum_or_zero
from tillroll.functions.times import date_of
from tillroll.operators.skew import skew_join
from tillroll.operators.volumes import group_by_period
from tillroll.orders.records import parse_dispatches, parse_lines
from tillroll.pricing.tariff import STANDARD_TARIFF, UNROUNDED_MONEY, Tariff
from tillroll.sources.tables import Source, Tables, open_tables


def order_charges(tables: Tables, tariff: Tariff) -> DataFrame:
    """Return one row per picked-up dispatch, with its distance and order charges.

    Order lines are pre-aggregated by order before the shuffle, so the join is one-to-one.
    """
    prices_df = tariff.price_list(tables["pizza_names"])
    charges_df = (
        skew_join(parse_lines(tables["customer_orders"]), prices_df, "pizza_id", "left")
        .withColumn("surcharge", F.size("extra_ids") * tariff.extra_price)
        .groupBy("order_id")
        .agg(
            date_of(F.min("order_time")).alias("order_date"),
            F.sum("price").alias("pizza_revenue"),
            F.sum(F.when(F.isnotnull("price"), F.col("surcharge"))).alias(
                "extras_revenue"
            ),
            (F.count("price") * F.sum("surcharge")).alias("pooled_extras_revenue"),
        )
    )
    dispatches_df = parse_dispatches(
        tables["runner_orders"].filter(is_picked_up())
    ).select("order_id", "km", is_delivered().alias("is_delivered"))
    return dispatches_df.join(charges_df, "order_id", "left")


def takings(tables: Tables, tariff: Tariff = STANDARD_TARIFF) -> DataFrame:
    """Sum the revenue and distance from :func:`order_charges` by delivery status."""
    measure_cols = ("pizza_revenue", "extras_revenue", "pooled_extras_revenue", "km")
    agg_exprs = [F.sum(col_name).alias(col_name) for col_name in measure_cols]
    return order_charges(tables, tariff).groupBy("is_delivered").agg(*agg_exprs)


def picked_up_revenue(
    spark: SparkSession, source: Source, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Return revenue from picked-up pizzas, excluding extras."""
    totals_df = takings(open_tables(spark, source), tariff)
    return _total_revenue(totals_df, F.col("pizza_revenue"))


def delivered_revenue(
    spark: SparkSession, source: Source, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Return revenue from delivered pizzas, excluding extras."""
    totals_df = takings(open_tables(spark, source), tariff).filter("is_delivered")
    return _total_revenue(totals_df, F.col("pizza_revenue"))


def picked_up_revenue_with_pooled_extras(
    spark: SparkSession, source: Source, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Return picked-up revenue, charging each pizza for all the extras in its order."""
    totals_df = takings(open_tables(spark, source), tariff)
    return _total_revenue(
        totals_df, F.col("pizza_revenue") + F.col("pooled_extras_revenue")
    )


def delivered_revenue_with_extras(
    spark: SparkSession, source: Source, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Return delivered revenue, charging each extra once."""
    totals_df = takings(open_tables(spark, source), tariff).filter("is_delivered")
    return _total_revenue(totals_df, F.col("pizza_revenue") + F.col("extras_revenue"))


def picked_up_profit(
    spark: SparkSession, source: Source, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Return revenue, courier cost and profit for picked-up orders."""
    return _total_profit(takings(open_tables(spark, source), tariff), tariff)


def delivered_profit(
    spark: SparkSession, source: Source, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Return revenue, courier cost and profit for delivered orders."""
    return _total_profit(
        takings(open_tables(spark, source), tariff).filter("is_delivered"), tariff
    )


def profit_by_period(
    spark: SparkSession, source: Source, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Roll up deliveries, revenue, courier cost and profit by day, by month and overall."""
    daily_df = (
        order_charges(open_tables(spark, source), tariff)
        .filter("is_delivered")
        .groupBy("order_date")
        .agg(
            F.count("*").alias("orders"),
            F.sum("pizza_revenue").alias("pizza_revenue"),
            F.sum("km").alias("km"),
        )
    )
    cost, profit = _cost_and_profit(
        sum_or_zero("pizza_revenue"), sum_or_zero("km"), tariff
    )
    return group_by_period(daily_df, "order_date").agg(
        sum_or_zero("orders").alias("deliveries"),
        sum_or_zero("pizza_revenue").alias("revenue"),
        cost.alias("runner_cost"),
        profit.alias("net_profit"),
    )


def profit_summary(
    spark: SparkSession, source: Source, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Compare picked-up and delivered totals to show the cost of cancellations after pickup."""

    def build_summary_struct(basis: str, condition: Column) -> Column:
        revenue = sum_or_zero("pizza_revenue", condition)
        cost, profit = _cost_and_profit(revenue, sum_or_zero("km", condition), tariff)
        return F.struct(
            F.lit(basis).alias("basis"),
            revenue.alias("pizza_revenue"),
            sum_or_zero("extras_revenue", condition).alias("extras_revenue"),
            cost.alias("runner_cost"),
            profit.alias("net_profit"),
        )

    summaries = F.array(
        build_summary_struct("picked_up", F.lit(True)),
        build_summary_struct("delivered", F.col("is_delivered")),
    )
    totals_df = takings(open_tables(spark, source), tariff)
    return totals_df.agg(summaries.alias("bases")).select(F.inline("bases"))


def _total_revenue(totals_df: DataFrame, revenue: Column) -> DataFrame:
    return totals_df.agg(F.sum(revenue).alias("total_revenue"))


def _total_profit(totals_df: DataFrame, tariff: Tariff) -> DataFrame:
    revenue = F.sum("pizza_revenue")
    cost, profit = _cost_and_profit(revenue, F.sum("km"), tariff)
    return totals_df.agg(
        revenue.alias("total_revenue"),
        cost.alias("total_runner_cost"),
        profit.alias("net_profit"),
    )


def _cost_and_profit(
    revenue: Column, km: Column, tariff: Tariff
) -> tuple[Column, Column]:
    cost = km * tariff.rate_per_km
    return cost.cast(UNROUNDED_MONEY), (revenue - cost).cast(UNROUNDED_MONEY)
