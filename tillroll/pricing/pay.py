"""Courier pay statements."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.measures import sum_or_zero
from tillroll.functions.times import FIRST_WEEK_START, week_number
from tillroll.orders.records import parse_dispatches
from tillroll.pricing.tariff import STANDARD_TARIFF, Tariff
from tillroll.sources.files import Location
from tillroll.sources.outputs import output_folder, publish
from tillroll.sources.tables import Source, open_tables


def courier_weekly_pay(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    tariff: Tariff = STANDARD_TARIFF,
    anchor: date = FIRST_WEEK_START,
) -> DataFrame:
    """Publish each courier's weekly pay, based on the distance of the orders they picked up.

    A trip is paid even if its order was later cancelled. Trips with an unparseable distance are
    unpaid and counted separately so that payroll can follow up. Only the weekly total is rounded.
    """
    dispatches_df = open_tables(spark, source)["runner_orders"]
    weekly_pay_df = (
        parse_dispatches(dispatches_df)
        .dropna(subset=["runner_id", "pickup_at"])
        .groupBy("runner_id", week_number("pickup_at", anchor).alias("week_number"))
        .agg(
            F.count("*").alias("trips"),
            F.count_if(F.isnull("km")).alias("unmeasured_trips"),
            sum_or_zero("km").alias("total_km"),
        )
        .withColumn(
            "pay", (F.col("total_km") * tariff.rate_per_km).cast("decimal(18,2)")
        )
    )
    return publish(
        weekly_pay_df, output_folder(spark, output, "weekly-pay"), "courier_weekly_pay"
    )
