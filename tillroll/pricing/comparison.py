"""Compare the revenue and cost of delivered orders under alternative tariffs."""

from collections.abc import Sequence
from dataclasses import replace
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.measures import null_to_zero, sum_or_zero
from tillroll.operators.skew import skew_join
from tillroll.orders.records import deliveries, parse_lines
from tillroll.pricing.tariff import STANDARD_TARIFF, UNROUNDED_MONEY, Tariff
from tillroll.scenarios import require_distinct_names
from tillroll.sources.files import Location
from tillroll.sources.outputs import output_folder, publish
from tillroll.sources.tables import Source, open_tables

NamedTariffs = Sequence[tuple[str, Tariff]]

# Tariffs to compare when the caller does not provide any.
DEFAULT_TARIFFS = (
    ("current", replace(STANDARD_TARIFF, extra_price=0)),
    ("paid_extras", STANDARD_TARIFF),
    ("proposed", Tariff.parse("Meatlovers=13.50,Vegetarian=11,extra=0.75,km=0.45")),
)

_TARIFFS_USED_SCHEMA = (
    "tariff string, pizza_prices map<string, decimal(18,2)>, extra_price decimal(18,2), "
    "rate_per_km decimal(18,2)"
)


def compare_tariffs(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    tariffs: NamedTariffs = DEFAULT_TARIFFS,
) -> DataFrame:
    """Compute revenue, courier cost, profit and the number of loss-making deliveries per tariff.

    All tariffs are evaluated in a single pass. The result is written to ``tariff_comparison``, and
    the tariff definitions to ``tariffs_used``.
    """
    require_distinct_names(tariffs)
    tables = open_tables(spark, source)
    prices = F.array(*[tariff.pizza_price() for _, tariff in tariffs]).alias("prices")
    prices_df = tables["pizza_names"].select("pizza_id", prices)
    charge_exprs = [
        F.sum(F.col("prices")[index] + F.size("extra_ids") * tariff.extra_price)
        for index, (_, tariff) in enumerate(tariffs)
    ]
    charges_df = (
        skew_join(parse_lines(tables["customer_orders"]), prices_df, "pizza_id")
        .groupBy("order_id")
        .agg(F.array(*charge_exprs).alias("charges"))
    )
    summaries = [
        _tariff_summary(
            name,
            null_to_zero(F.col("charges")[index]),
            null_to_zero("km") * tariff.rate_per_km,
        )
        for index, (name, tariff) in enumerate(tariffs)
    ]
    delivered_df = deliveries(tables).join(charges_df, "order_id", "left")
    result_df = delivered_df.agg(F.array(*summaries).alias("outcomes")).select(
        F.inline("outcomes")
    )

    output_dir = output_folder(spark, output, "tariffs")
    published_df = publish(result_df, output_dir, "tariff_comparison")
    tariff_rows = [(name, *_as_decimals(tariff)) for name, tariff in tariffs]
    publish(
        spark.createDataFrame(tariff_rows, _TARIFFS_USED_SCHEMA).coalesce(1),
        output_dir,
        "tariffs_used",
    )
    return published_df


def _tariff_summary(name: str, revenue: Column, cost: Column) -> Column:
    return F.struct(
        F.lit(name).alias("tariff"),
        F.count("*").alias("deliveries"),
        sum_or_zero(revenue).cast("decimal(18,2)").alias("revenue"),
        sum_or_zero(cost).cast(UNROUNDED_MONEY).alias("runner_cost"),
        (sum_or_zero(revenue) - sum_or_zero(cost))
        .cast(UNROUNDED_MONEY)
        .alias("net_profit"),
        F.count_if(cost > revenue).alias("loss_orders"),
    )


def _as_decimals(tariff: Tariff) -> tuple[dict[str, Decimal], Decimal, Decimal]:
    prices = {pizza: Decimal(price) for pizza, price in tariff.pizza_prices.items()}
    return prices, Decimal(tariff.extra_price), Decimal(tariff.rate_per_km)
