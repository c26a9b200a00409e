"""Cancellation risk prediction for newly placed orders."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.measures import null_to_zero
from tillroll.functions.text import is_blank
from tillroll.functions.times import date_of
from tillroll.models.fitting import HOLDOUT_START, fit_glm, hour_factor, weekday_factor
from tillroll.operators.skew import skew_join
from tillroll.orders.records import order_headers
from tillroll.sources.outputs import materialize
from tillroll.sources.tables import Source, Tables, open_tables

# Pseudo-count added to observed and expected cancellations to limit the impact of a single one.
PRIOR_CANCELLATIONS = 3


def predict_cancellation(
    spark: SparkSession, source: Source, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Predict the cancellation probability of each dispatched order placed on or after ``cutoff``.

    A logistic regression estimates a baseline from the order's hour, weekday, size and whether it
    has a courier. The odds are then scaled by the smoothed ratios of observed to expected
    cancellations in the courier's and the customer's historical orders.
    """
    orders = materialize(
        _order_features(open_tables(spark, source), cutoff), "order-risks"
    )
    training = (
        orders.filter("is_past")
        .groupBy("hour", "weekday", "pizzas", "unassigned")
        .agg(
            F.avg(F.col("cancelled").cast("int")).alias("label"),
            F.count("*").alias("weight"),
        )
    )
    covariates = [F.log("pizzas"), F.col("unassigned").cast("int")]
    factors = [hour_factor("hour"), weekday_factor("weekday")]
    scored = orders.withColumn(
        "log_odds", fit_glm(training, "binomial", covariates, factors, ridge=30)
    )
    history = scored.filter("is_past")
    holdout = scored.filter(~F.col("is_past"))
    for key in ("runner_id", "customer_id"):
        holdout = _adjust_for_history(holdout, history, key)
    return holdout.select(
        "order_id", "cancelled", _probability().alias("cancel_probability")
    )


def _order_features(tables: Tables, cutoff: date) -> DataFrame:
    outcomes = tables["runner_orders"].withColumn(
        "cancelled", ~is_blank("cancellation")
    )
    orders = order_headers(tables["customer_orders"]).dropna(subset="ordered_at")
    return orders.join(outcomes, "order_id").select(
        "order_id",
        "customer_id",
        "runner_id",
        "pizzas",
        "cancelled",
        F.hour("ordered_at").alias("hour"),
        F.weekday("ordered_at").alias("weekday"),
        F.isnull("runner_id").alias("unassigned"),
        (date_of("ordered_at") < cutoff).alias("is_past"),
    )


def _adjust_for_history(holdout: DataFrame, history: DataFrame, key: str) -> DataFrame:
    observed = F.count_if("cancelled") + PRIOR_CANCELLATIONS
    expected = F.sum(_probability()) + PRIOR_CANCELLATIONS
    adjustments = history.groupBy(key).agg(F.log(observed / expected).alias("record"))
    return (
        skew_join(holdout, adjustments, key, "left")
        .withColumn("log_odds", F.col("log_odds") + null_to_zero("record"))
        .drop("record")
    )


def _probability() -> Column:
    return 1 / (1 + F.exp(-F.col("log_odds")))
