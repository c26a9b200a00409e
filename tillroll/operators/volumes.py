"""Aggregations by hour of day, weekday, week and calendar period."""

from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillroll.functions.times import FIRST_WEEK_START, week_number, weekday_name


def volume_by(
    df: DataFrame,
    time_col: str,
    bucket: Literal["hour_of_day", "day_of_week", "week_number"],
    measure: Column,
    anchor_date: date = FIRST_WEEK_START,
) -> DataFrame:
    """Aggregate ``measure`` per non-empty time bucket. Null timestamps form their own bucket.

    Weeks are seven-day periods counted from ``anchor_date``.
    """
    if bucket == "hour_of_day":
        return df.groupBy(F.hour(time_col).alias(bucket)).agg(measure)
    if bucket == "week_number":
        return df.groupBy(week_number(time_col, anchor_date).alias(bucket)).agg(measure)
    if bucket == "day_of_week":
        weekday_totals = df.groupBy(F.weekday(time_col).alias(bucket)).agg(measure)
        return weekday_totals.withColumn(bucket, weekday_name(bucket))
    raise ValueError(f"unknown time bucket {bucket!r}")


def group_by_period(daily_df: DataFrame, date_col: str) -> GroupedData:
    """Group daily rows by ``grain`` and ``period`` at the daily, monthly and overall grains.

    Null dates fall into the ``unknown`` period, so every grain sums to the overall total.
    """
    periods = {
        "day": F.date_format(date_col, "yyyy-MM-dd"),
        "month": F.date_format(date_col, "yyyy-MM"),
        "all": F.lit("all"),
    }
    period_structs = [
        F.struct(
            F.lit(grain).alias("grain"),
            F.coalesce(period, F.lit("unknown")).alias("period"),
        )
        for grain, period in periods.items()
    ]
    return daily_df.select("*", F.inline(F.array(*period_structs))).groupBy(
        "grain", "period"
    )
