"""Loyalty points schemes and calculations."""

from collections.abc import Collection
from dataclasses import dataclass, fields, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.measures import (
    from_hundredths,
    first_matching_value,
    sum_or_zero,
)
from tillroll.loyalty.sales import (
    cents_spent,
    filtered_sales,
    days_since_joining,
    priced_sales,
)
from tillroll.operators.repeats import weight
from tillroll.scenarios import parse_settings
from tillroll.sources.tables import Source, open_tables


@dataclass(frozen=True)
class PointsScheme:
    """A points-per-dollar rate, with a multiplier for bonus products and the welcome period.

    ``welcome_days`` includes the join date. The two bonuses do not stack.
    """

    per_dollar: int = 10
    multiplier: int = 2
    bonus_products: tuple[int, ...] = (1,)
    welcome_days: int = 0

    def __post_init__(self):
        values = (self.per_dollar, self.multiplier, self.welcome_days)
        if not all(isinstance(value, int) and value >= 0 for value in values):
            raise ValueError(f"points rules need whole numbers from 0 on: {self}")

    @classmethod
    def parse(cls, text: str) -> "PointsScheme":
        """Parse a string such as ``per_dollar=8,multiplier=3,bonus_products=2+5,welcome_days=14``.

        Omitted settings use their defaults.
        """
        settings = parse_settings(text)
        if unknown_keys := settings.keys() - {field.name for field in fields(cls)}:
            raise ValueError(
                f"points rules have no setting {', '.join(sorted(unknown_keys))}"
            )
        raw_products = settings.pop("bonus_products", None)
        scheme = cls(**{key: int(value) for key, value in settings.items()})
        if raw_products is None:
            return scheme
        product_ids = [] if raw_products == "none" else raw_products.split("+")
        return replace(scheme, bonus_products=tuple(map(int, product_ids)))

    def hundredths(self) -> Column:
        """Return a priced sale's points in hundredths. The welcome bonus requires ``join_date``."""
        bonus_rate = self.per_dollar * self.multiplier
        rules = [(F.col("product_id").isin(list(self.bonus_products)), bonus_rate)]
        if self.welcome_days:
            rules.append(
                (days_since_joining().between(0, self.welcome_days - 1), bonus_rate)
            )
        return F.col("cents") * first_matching_value(rules, default=self.per_dollar)


STANDARD_SCHEME = PointsScheme()
WELCOME_WEEK = PointsScheme(welcome_days=7)
FLAT_PROMOTION = PointsScheme(per_dollar=1, bonus_products=(), welcome_days=8)

# Inclusive end date of the promotion statement.
PROMOTION_CUTOFF = date(2021, 1, 31)


def daily_subtotals(sales: DataFrame, *schemes: PointsScheme) -> DataFrame:
    """Aggregate priced sales by customer and day, with a separate row for each bonus product.

    Pre-aggregating preserves point totals and leaves few rows to join with ``members``, even for a
    shared loyalty card.
    """
    bonus_products = [
        product for scheme in schemes for product in scheme.bonus_products
    ]
    bonus_product_id = F.when(
        F.col("product_id").isin(bonus_products), F.col("product_id")
    )
    grouped = sales.groupBy(
        "customer_id", "order_date", bonus_product_id.alias("product_id")
    )
    return grouped.agg(cents_spent(sales).alias("cents"))


def customer_points(
    spark: SparkSession, source: Source, scheme: PointsScheme = STANDARD_SCHEME
) -> DataFrame:
    """Return total points per customer, including non-members.

    The default scheme awards ten points per dollar, doubled for the bonus product.
    """
    return _points_per_customer(
        priced_sales(open_tables(spark, source), shared=True), scheme
    )


def promotion_points(
    spark: SparkSession,
    source: Source,
    cutoff: date = PROMOTION_CUTOFF,
    customers: Collection[str] | None = None,
    scheme: PointsScheme = FLAT_PROMOTION,
) -> DataFrame:
    """Return each member's points up to and including ``cutoff``.

    The default scheme awards one point per dollar, doubled for eight days from the join date.
    Purchases before joining also count. All members are included unless filtered by ``customers``.
    """
    tables = open_tables(spark, source)
    subtotals = daily_subtotals(filtered_sales(tables, cutoff, customers), scheme)
    return _points_per_customer(
        subtotals.join(tables["members"], "customer_id"), scheme
    )


def welcome_week_points(
    spark: SparkSession,
    source: Source,
    cutoff: date = PROMOTION_CUTOFF,
    customers: Collection[str] | None = None,
) -> DataFrame:
    """Return each member's points up to and including ``cutoff`` under the welcome week scheme.

    Standard rates apply, except that all products earn double points in the first week.
    """
    return promotion_points(spark, source, cutoff, customers, WELCOME_WEEK)


def points_balance_history(
    spark: SparkSession, source: Source, scheme: PointsScheme = WELCOME_WEEK
) -> DataFrame:
    """Return the points earned and running balance for each member and purchase date."""
    tables = open_tables(spark, source)
    daily_points = (
        daily_subtotals(priced_sales(tables).dropna(subset="order_date"), scheme)
        .join(tables["members"], "customer_id")
        .groupBy("customer_id", "order_date")
        .agg(sum_or_zero(scheme.hundredths()).alias("points"))
    )
    balance = F.sum("points").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    return daily_points.select(
        "customer_id",
        "order_date",
        from_hundredths("points").alias("points_earned"),
        from_hundredths(balance).alias("points_balance"),
    )


def _points_per_customer(sales: DataFrame, scheme: PointsScheme) -> DataFrame:
    points = from_hundredths(F.sum(scheme.hundredths() * weight(sales)))
    return sales.groupBy("customer_id").agg(points.alias("total_points"))
