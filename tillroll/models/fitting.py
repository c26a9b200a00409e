"""Generalised linear models, fitted on pre-aggregated data and scored as Column expressions."""

from collections.abc import Sequence
from datetime import date
from typing import Literal

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.times import WEEKDAYS

# Jobs train on data before this date and predict for data on or after it.
HOLDOUT_START = date(2021, 5, 1)

Factor = tuple[Column, int]


def hour_factor(hour_col: str) -> Factor:
    """Return a categorical factor with one level per hour of the day."""
    return F.col(hour_col), 24


def weekday_factor(weekday_col: str) -> Factor:
    """Return a categorical factor with one level per day of the week."""
    return F.col(weekday_col), len(WEEKDAYS)


def fit_glm(
    df: DataFrame,
    family: Literal["gaussian", "binomial", "poisson"],
    covariates: Sequence[Column],
    factors: Sequence[Factor],
    ridge: float,
) -> Column:
    """Fit a GLM and return its linear predictor, or 0 if there is no training data.

    Each row of ``df`` holds the mean ``label`` of ``weight`` observations with identical features.
    ``covariates`` are numeric features that enter linearly. Each factor is a column of zero-based
    levels paired with the number of levels, and is one-hot encoded. ``ridge`` is the L2 penalty,
    which shrinks each coefficient toward zero with the weight of that many observations.
    """
    indicators = [
        column == level for column, num_levels in factors for level in range(num_levels)
    ]
    features = array_to_vector(
        F.array(*[term.cast("double") for term in [*covariates, *indicators]])
    )
    training = df.select(features.alias("features"), "label", "weight").persist()
    try:
        num_observations = training.agg(F.sum("weight")).first()[0]
        if not num_observations:
            return F.lit(0.0)
        model = GeneralizedLinearRegression(
            family=family, weightCol="weight", regParam=ridge / num_observations
        ).fit(training)
    finally:
        training.unpersist()
    coefficients = iter(model.coefficients.toArray().tolist())
    terms = [covariate * next(coefficients) for covariate in covariates]
    for column, num_levels in factors:
        terms.append(
            F.get(F.lit([next(coefficients) for _ in range(num_levels)]), column)
        )
    return sum(terms, F.lit(model.intercept))
