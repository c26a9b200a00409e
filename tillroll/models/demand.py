"""Hourly pizza demand forecasting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.measures import null_to_zero
from tillroll.functions.times import from_seconds, to_seconds
from tillroll.models.fitting import fit_glm, hour_factor, weekday_factor
from tillroll.sources.outputs import materialize
from tillroll.sources.tables import Source, open_tables

FORECAST_START = date(2021, 6, 1)

_SECONDS_PER_HOUR = 60 * 60
_HOURS_PER_YEAR = 365 * 24


def forecast_hourly_demand(
    spark: SparkSession, source: Source, cutoff: date = FORECAST_START, days: int = 30
) -> DataFrame:
    """Forecast the pizzas ordered per hour for ``days`` days starting at ``cutoff``.

    Fits a Poisson regression with multiplicative daily and weekly seasonality and a trend. The
    training data covers every hour from the start of the first order date, including hours with no
    orders. Actual counts are returned alongside the forecast and are 0 for future hours.
    """
    origin = to_seconds(F.lit(cutoff).cast("timestamp_ntz"))
    hour_offset = F.floor((to_seconds("order_time") - origin) / _SECONDS_PER_HOUR)
    order_lines = open_tables(spark, source)["customer_orders"].dropna(
        subset="order_time"
    )
    counts = materialize(
        order_lines.groupBy(hour_offset.alias("ahead")).count(), "hourly-demand"
    )
    first_day_offset = min(0, counts.agg(F.min("ahead")).first()[0] or 0) // 24
    hour_start = from_seconds(origin + F.col("ahead") * _SECONDS_PER_HOUR)
    hourly_demand = (
        spark.range(first_day_offset * 24, days * 24)
        .toDF("ahead")
        .join(counts, "ahead", "left")
        .select(
            "ahead",
            hour_start.alias("hour_start"),
            F.hour(hour_start).alias("hour"),
            F.weekday(hour_start).alias("weekday"),
            null_to_zero("count").alias("actual_pizzas"),
        )
    )
    training = hourly_demand.filter(F.col("ahead") < 0).withColumns(
        {"label": F.col("actual_pizzas"), "weight": F.lit(1)}
    )
    year_offset = F.col("ahead") / _HOURS_PER_YEAR
    factors = [hour_factor("hour"), weekday_factor("weekday")]
    forecast = F.exp(fit_glm(training, "poisson", [year_offset], factors, ridge=1))
    return hourly_demand.filter(F.col("ahead") >= 0).select(
        "hour_start", "actual_pizzas", forecast.alias("predicted_pizzas")
    )
