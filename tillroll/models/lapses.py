"""Lapse (churn) prediction for restaurant customers."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.models.fitting import HOLDOUT_START, fit_glm
from tillroll.sources.outputs import materialize
from tillroll.sources.tables import Source, open_tables

# Number of training snapshot dates, spaced a month apart, whose labels are known by the cutoff.
TRAINING_DAYS = 3
RECENT_DAYS = 90


def predict_lapsing_customers(
    spark: SparkSession, source: Source, cutoff: date = HOLDOUT_START, days: int = 60
) -> DataFrame:
    """Predict each customer's probability of not visiting for ``days`` days from ``cutoff``.

    A logistic regression is trained on recency and frequency features from earlier snapshots. Its
    strongest predictor is the number of visits missed, given the customer's usual visit rate.
    ``lapsed`` in the output is the observed outcome and is not used for the prediction.
    """
    training_dates = [
        cutoff - timedelta(days + 30 * month) for month in range(TRAINING_DAYS)
    ]
    sales = open_tables(spark, source)["restaurant_sales"]
    snapshots = materialize(
        _customer_snapshots(sales, [cutoff, *training_dates], days), "visit-histories"
    )
    training = (
        snapshots.filter(F.col("as_of") < cutoff)
        .groupBy("absence", "tenure", "visits", "recent_visits")
        .agg(
            F.avg(F.col("lapsed").cast("int")).alias("label"),
            F.count("*").alias("weight"),
        )
    )
    missed_visits = (
        F.col("absence") * F.col("visits") / (F.col("tenure") - F.col("absence") + days)
    )
    log_features = [
        F.log1p(name) for name in ("absence", "tenure", "visits", "recent_visits")
    ]
    log_odds = fit_glm(
        training,
        "binomial",
        [*log_features, F.log1p(missed_visits), F.sqrt(missed_visits)],
        [],
        ridge=3,
    )
    probability = (1 / (1 + F.exp(-log_odds))).alias("lapse_probability")
    current_snapshot = snapshots.filter(F.col("as_of") == cutoff)
    return current_snapshot.select("customer_id", "last_visit", "lapsed", probability)


def _customer_snapshots(
    sales: DataFrame, as_of_dates: list[date], days: int
) -> DataFrame:
    """Build point-in-time features and the ``lapsed`` label per customer and as-of date."""
    days_ago = F.datediff("as_of", "order_date")
    past_visit_age = F.when(days_ago > 0, days_ago)
    return (
        sales.select("customer_id", "order_date")
        .dropna()
        .distinct()
        .withColumn("as_of", F.explode(F.lit(as_of_dates)))
        .groupBy("customer_id", "as_of")
        .agg(
            F.min(past_visit_age).alias("absence"),
            F.max(past_visit_age).alias("tenure"),
            F.count(past_visit_age).alias("visits"),
            F.count_if(past_visit_age <= RECENT_DAYS).alias("recent_visits"),
            (~F.bool_or(days_ago.between(1 - days, 0))).alias("lapsed"),
        )
        .filter(F.col("visits") > 0)
        .withColumn("last_visit", F.date_sub("as_of", "absence"))
    )
