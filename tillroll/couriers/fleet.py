"""Fleet size and reliability metrics."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.fulfilment import is_delivered
from tillroll.functions.measures import null_to_zero, percent
from tillroll.functions.times import (
    FIRST_WEEK_START,
    SECONDS_PER_DAY,
    date_of,
    from_seconds,
    to_seconds,
    week_number,
)
from tillroll.operators.ranking import with_running_totals
from tillroll.operators.volumes import volume_by
from tillroll.orders.records import deliveries, parse_dispatches
from tillroll.sources.outputs import materialize
from tillroll.sources.tables import Source, open_tables

# Cap trip durations to avoid overflow. A capped trip still ends after any four-digit year.
_UNBOUNDED_MINUTES = 10_000 * 366 * 24 * 60


def success_rate_percent() -> Column:
    """Return ``successful_deliveries`` as a percentage of ``total_orders``."""
    return percent("successful_deliveries", "total_orders").alias(
        "success_rate_percent"
    )


def weekly_signups(
    spark: SparkSession, source: Source, anchor: date = FIRST_WEEK_START
) -> DataFrame:
    """Count new couriers per week, where week 1 starts on ``anchor``."""
    runners_df = open_tables(spark, source)["runners"]
    signup_count = F.count("*").alias("runners_signed_up")
    weekly_df = volume_by(
        runners_df, "registration_date", "week_number", signup_count, anchor
    )
    return weekly_df.orderBy("week_number")


def success_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the count and percentage of each courier's assigned orders that were delivered."""
    dispatches_df = open_tables(spark, source)["runner_orders"]
    return (
        dispatches_df.groupBy("runner_id")
        .agg(*_order_count_aggregates())
        .select("*", success_rate_percent())
    )


def courier_summary(
    spark: SparkSession, source: Source, anchor: date = FIRST_WEEK_START
) -> DataFrame:
    """Summarize sign-up week, success rate, distance and duration range per courier.

    Includes every courier who is registered or has an assigned order.
    """
    tables = open_tables(spark, source)
    assigned_df = tables["runner_orders"].dropna(subset="runner_id")
    courier_stats_df = (
        parse_dispatches(assigned_df)
        .withColumns(
            {name: F.when(is_delivered(), F.col(name)) for name in ("km", "minutes")}
        )
        .groupBy("runner_id")
        .agg(
            *_order_count_aggregates(),
            F.sum("km").alias("total_km"),
            (F.max("minutes") - F.min("minutes")).alias("duration_range"),
        )
    )
    return courier_stats_df.join(tables["runners"], "runner_id", "full").select(
        "runner_id",
        week_number("registration_date", anchor).alias("signup_week"),
        null_to_zero("total_orders").alias("total_orders"),
        null_to_zero("successful_deliveries").alias("successful_deliveries"),
        success_rate_percent(),
        "total_km",
        "duration_range",
    )


def peak_concurrent_deliveries(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each day's peak number of concurrent deliveries and when it was first reached.

    Uses a sweep line to avoid a self-join. Each trip emits +1 at pickup and -1 when it ends, and
    the running total of those events gives the number of active trips, including across midnight.
    """
    trips_df = deliveries(open_tables(spark, source)).select(
        to_seconds("pickup_at").alias("start"), "minutes"
    )
    start, minutes = F.col("start"), F.col("minutes")
    end = start + F.least(minutes, F.lit(_UNBOUNDED_MINUTES)) * 60
    events = F.array(
        F.struct(start.alias("second"), F.lit(1).alias("step")),
        F.struct(end.alias("second"), F.lit(-1).alias("step")),
    )
    deltas_df = (
        trips_df.select(F.inline(F.when(start.isNotNull() & (minutes > 0), events)))
        .groupBy("second")
        .agg(
            F.sum("step").alias("change"),
            F.count_if(F.col("step") > 0).alias("pickups"),
        )
    )
    day = F.floor(F.col("second") / SECONDS_PER_DAY)
    peak_sort_key = F.struct(-F.col("under_way"), "second")
    return (
        with_running_totals(
            materialize(deltas_df, "trip-steps"), "second", day, {"under_way": "change"}
        )
        .filter(F.col("pickups") > 0)
        .groupBy(date_of(from_seconds("second")).alias("pickup_date"))
        .agg(
            F.sum("pickups").alias("trips"),
            F.max("under_way").alias("peak_trips"),
            from_seconds(F.min(peak_sort_key)["second"]).alias("peak_at"),
        )
    )


def _order_count_aggregates() -> list[Column]:
    return [
        F.count("*").alias("total_orders"),
        F.count_if(is_delivered()).alias("successful_deliveries"),
    ]
