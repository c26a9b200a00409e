"""Delivery time prediction and adjusted mean delivery times per courier."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.couriers.trips import has_valid_measurements
from tillroll.functions.measures import null_to_zero
from tillroll.functions.times import date_of
from tillroll.models.fitting import HOLDOUT_START, fit_glm, hour_factor
from tillroll.operators.effects import adjusted_means
from tillroll.operators.skew import skew_join
from tillroll.orders.records import delivered_orders, deliveries
from tillroll.sources.outputs import materialize
from tillroll.sources.tables import Source, open_tables

# Pseudo-count of average trips, which shrinks the effects of couriers with few trips toward zero.
PRIOR_TRIPS = 5
# Clip residuals at about a factor of two either way; larger ones are likely data entry errors.
_MAX_LOG_RESIDUAL = 0.7


def predict_delivery_minutes(
    spark: SparkSession, source: Source, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Predict the minutes of each trip on or after ``cutoff``, using features known at pickup.

    The prediction is the product of a distance curve, an hour-of-day traffic effect and a courier
    effect. The model is fitted on a log scale to limit the influence of mistyped durations.
    """
    trips = (
        materialize(deliveries(open_tables(spark, source)), "trips")
        .filter(has_valid_measurements())
        .withColumns(
            {"hour": F.hour("pickup_at"), "is_past": date_of("pickup_at") < cutoff}
        )
    )
    history = trips.filter("is_past")
    training = history.groupBy("km", "hour").agg(
        F.avg(F.log("minutes")).alias("label"), F.count("*").alias("weight")
    )
    log_km = F.log1p("km")
    baseline = fit_glm(
        training, "gaussian", [log_km, log_km**2], [hour_factor("hour")], ridge=1
    )
    clipped_residual = F.greatest(
        F.least(F.log("minutes") - baseline, F.lit(_MAX_LOG_RESIDUAL)),
        F.lit(-_MAX_LOG_RESIDUAL),
    )
    courier_effects = history.groupBy("runner_id").agg(
        (F.sum(clipped_residual) / (F.count("*") + PRIOR_TRIPS)).alias("pace")
    )
    return skew_join(
        trips.filter(~F.col("is_past")), courier_effects, "runner_id", "left"
    ).select(
        "order_id",
        F.col("minutes").alias("actual_minutes"),
        F.exp(baseline + null_to_zero("pace")).alias("predicted_minutes"),
    )


def courier_adjusted_minutes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each courier's mean minutes per trip, controlling for the customers they served.

    An unadjusted mean would penalise couriers whose customers live far away.
    """
    trips = (
        delivered_orders(open_tables(spark, source))
        .dropna(subset=["runner_id", "customer_id"])
        .filter(F.col("minutes") > 0)
    )
    return adjusted_means(
        trips, "runner_id", "customer_id", "minutes", PRIOR_TRIPS
    ).select(
        "runner_id",
        F.col("count").alias("trips"),
        F.col("adjusted_mean").alias("adjusted_minutes"),
    )
