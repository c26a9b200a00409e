"""What-if analysis of alternative loyalty rules: points issued and customer gains or losses."""

from collections.abc import Collection, Sequence
from dataclasses import astuple
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.measures import from_hundredths, sum_or_zero
from tillroll.loyalty.points import (
    STANDARD_SCHEME,
    WELCOME_WEEK,
    PointsScheme,
    daily_subtotals,
)
from tillroll.loyalty.sales import filtered_sales
from tillroll.scenarios import require_distinct_names
from tillroll.sources.files import Location
from tillroll.sources.outputs import output_folder, publish
from tillroll.sources.tables import Source, open_tables

NamedSchemes = Sequence[tuple[str, PointsScheme]]

# Rule sets compared by default. The first is the baseline.
DEFAULT_RULE_SETS = (
    ("standard", STANDARD_SCHEME),
    ("welcome_week", WELCOME_WEEK),
    (
        "proposed",
        PointsScheme(per_dollar=8, multiplier=3, bonus_products=(2,), welcome_days=14),
    ),
)

_RULES_USED_SCHEMA = (
    "rule_set string, per_dollar bigint, multiplier bigint, bonus_products array<bigint>, "
    "welcome_days bigint"
)


def compare_points_rules(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    rule_sets: NamedSchemes = DEFAULT_RULE_SETS,
    cutoff: date | None = None,
    customers: Collection[str] | None = None,
) -> DataFrame:
    """Return the points per rule set and how many customers gain or lose against the baseline.

    The first rule set is the baseline. All sales are included unless filtered by ``customers`` or
    an inclusive ``cutoff`` date. Per-customer points are written to ``points_by_rule_set`` and the
    rules to ``rule_sets_used``.
    """
    require_distinct_names(rule_sets)
    tables = open_tables(spark, source)
    schemes = [scheme for _, scheme in rule_sets]
    sales = filtered_sales(tables, cutoff, customers).dropna(subset="customer_id")
    points_structs = F.array(
        *[_points_struct(name, scheme, schemes[0]) for name, scheme in rule_sets]
    )
    points = (
        daily_subtotals(sales, *schemes)
        .join(tables["members"], "customer_id", "left")
        .groupBy("customer_id")
        .agg(points_structs.alias("earned"))
        .select("customer_id", F.inline("earned"))
    )
    folder = output_folder(spark, output, "points-rules")
    points = publish(points, folder, "points_by_rule_set")
    rule_rows = [(name, *astuple(scheme)) for name, scheme in rule_sets]
    publish(
        spark.createDataFrame(rule_rows, _RULES_USED_SCHEMA).coalesce(1),
        folder,
        "rule_sets_used",
    )
    summaries = F.array(*[_rule_set_summary(name) for name, _ in rule_sets])
    return points.agg(summaries.alias("outcomes")).select(F.inline("outcomes"))


def _points_struct(name: str, scheme: PointsScheme, baseline: PointsScheme) -> Column:
    points = sum_or_zero(scheme.hundredths())
    return F.struct(
        F.lit(name).alias("rule_set"),
        from_hundredths(points).alias("total_points"),
        from_hundredths(points - sum_or_zero("cents") * scheme.per_dollar).alias(
            "bonus_points"
        ),
        from_hundredths(points - sum_or_zero(baseline.hundredths())).alias("gain"),
    )


def _rule_set_summary(name: str) -> Column:
    in_rule_set = F.col("rule_set") == name
    return F.struct(
        F.lit(name).alias("rule_set"),
        F.count_if(in_rule_set).alias("customers"),
        sum_or_zero("total_points", in_rule_set)
        .cast("decimal(18,2)")
        .alias("total_points"),
        sum_or_zero("bonus_points", in_rule_set)
        .cast("decimal(18,2)")
        .alias("bonus_points"),
        F.count_if(in_rule_set & (F.col("gain") > 0)).alias("customers_gaining"),
        F.count_if(in_rule_set & (F.col("gain") < 0)).alias("customers_losing"),
    )
