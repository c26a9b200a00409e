"""Expressions for conditional rules, monetary amounts and exactly rounded ratios."""

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillroll.functions.columns import ColumnOrName, as_column

Amount = Column | int | Decimal


def first_matching_value(
    rules: Iterable[tuple[Column, Amount]], default: Amount
) -> Column:
    """Return the value of the first rule whose condition is true, or ``default``."""
    case_expr = F.lit(default)
    for condition, value in reversed(list(rules)):
        case_expr = F.when(condition, value).otherwise(case_expr)
    return case_expr


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def sum_or_zero(value: ColumnOrName, where: Column | None = None) -> Column:
    """Aggregate: sum the values in rows matching ``where``, returning 0 instead of null."""
    value = as_column(value)
    return null_to_zero(F.sum(value if where is None else F.when(where, value)))


def to_hundredths(amount: ColumnOrName) -> Column:
    """Convert a two-decimal amount to integer hundredths.

    Spark sums integers much faster than high-precision decimals.
    """
    return (as_column(amount) * 100).cast("bigint")


def from_hundredths(hundredths: ColumnOrName) -> Column:
    """Convert integer hundredths to a ``decimal(18,2)`` amount."""
    return (as_column(hundredths).cast("decimal(19,0)") * Decimal("0.01")).cast(
        "decimal(18,2)"
    )


def ratio(
    numerator: ColumnOrName,
    denominator: ColumnOrName,
    scale: int = 2,
    precision: int = 18,
) -> Column:
    """Return the exact quotient rounded half away from zero, or null on division by zero.

    Floating point would round 201 / 200 to 1.00. Integer division with one extra digit beyond
    ``scale`` always rounds correctly.
    """
    scaled_numerator = as_column(numerator) * F.lit(10 ** (scale + 1)).cast("bigint")
    scaled_quotient = F.call_function(
        "div", scaled_numerator, F.nullifzero(denominator)
    )
    return (scaled_quotient * Decimal(1).scaleb(-scale - 1)).cast(
        DecimalType(precision, scale)
    )


def exact_mean(value: ColumnOrName, scale: int = 2, precision: int = 18) -> Column:
    """Aggregate: return the mean of the non-null values, rounded as in :func:`ratio`."""
    return ratio(F.sum(value), F.count(value), scale, precision)


def weighted_mean(
    value: Column, weight: Column, scale: int = 2, precision: int = 18
) -> Column:
    """Aggregate: return the weighted mean of the non-null values, rounded as in :func:`ratio`."""
    return ratio(
        F.sum(value * weight), sum_or_zero(weight, value.isNotNull()), scale, precision
    )


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to two decimal places."""
    return ratio(as_column(part) * 100, total, scale=2, precision=5)
