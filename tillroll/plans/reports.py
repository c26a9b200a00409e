"""The five standard reports.

Each report validates its source tables, publishes its results and a summary as Parquet tables
under ``output``, and returns the summary. Rerunning a report overwrites its output tables.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillroll.couriers import fleet, pickups, trips
from tillroll.ingredients import changes, labels, recipes, usage
from tillroll.loyalty import membership, points, products, spending
from tillroll.orders import outcomes, volume
from tillroll.plans.manifest import ManifestEntry, Manifest
from tillroll.pricing import profit
from tillroll.sources.files import Location
from tillroll.sources.outputs import output_folder, publish
from tillroll.sources.schemas import BASE_TABLES
from tillroll.sources.tables import Source, Tables, open_tables

# Results are independent, so running a few at once keeps the cluster busy during straggler tasks.
CONCURRENT_RESULTS = 4

Analysis = Callable[[SparkSession, Source], DataFrame]
_Outcome = TypeVar("_Outcome")


@dataclass(frozen=True)
class Report:
    """A report definition: source tables, results keyed by output table name, and a summary.

    ``shared`` builds small intermediate tables used by several results. They are cached during a
    run, and Spark reuses the cache for any matching plan. Setting ``storing`` also lets results
    share large intermediate tables through :meth:`.Tables.stored`.
    """

    name: str
    tables: tuple[str, ...]
    results: Mapping[str, Analysis]
    summary: Analysis
    shared: tuple[Callable[[Tables], DataFrame], ...] = ()
    storing: bool = False

    def run(
        self, spark: SparkSession, source: Source, output: Location | None
    ) -> DataFrame:
        """Publish all results and the summary. Source tables are validated before any write."""
        tables = open_tables(spark, source)
        tables.require(self.tables)
        if self.storing:
            tables = tables.storing()
        output_dir = output_folder(spark, output, self.name)
        analyses = {f"{self.name}_summary": self.summary, **self.results}

        def publish_result(name: str) -> DataFrame:
            return publish(analyses[name](spark, tables), output_dir, name)

        with _cache_shared_tables([self], tables):
            summary_df, *_ = _run_concurrently(spark, publish_result, analyses)
        return summary_df


LOYALTY = Report(
    "loyalty_report",
    tables=("restaurant_sales", "menu", "members"),
    results={
        "d1_total_spend": spending.total_spend,
        "d2_visit_days": spending.visit_days,
        "d3_first_items": products.first_items,
        "d4_top_item": products.top_item,
        "d5_favourite_items": products.favourite_items,
        "d6_first_item_as_member": membership.first_item_as_member,
        "d7_last_items_before_joining": membership.last_items_before_joining,
        "d8_spend_before_joining": membership.spend_before_joining,
        "d9_points": points.customer_points,
        "d10_promo_points": points.promotion_points,
        "d11_member_ledger": membership.member_ledger,
        "d12_ranked_ledger": membership.ranked_ledger,
    },
    summary=spending.customer_summary,
    storing=True,
)
ORDER_METRICS = Report(
    "order_metrics_report",
    tables=("customer_orders", "runner_orders", "pizza_names"),
    results={
        "m1_pizza_count": volume.pizza_count,
        "m2_order_count": volume.order_count,
        "m3_deliveries_by_runner": outcomes.deliveries_by_runner,
        "m4_delivered_by_pizza": outcomes.delivered_by_pizza,
        "m5_customer_pizza_mix": volume.customer_pizza_mix,
        "m6_largest_delivery": outcomes.largest_delivery,
        "m7_changed_vs_unchanged": outcomes.changes_as_typed,
        "m8_both_changes": outcomes.both_changes,
        "m9_hourly_volume": volume.hourly_volume,
        "m10_weekday_volume": volume.weekday_pizzas,
    },
    summary=outcomes.daily_summary,
)
COURIERS = Report(
    "courier_report",
    tables=("customer_orders", "runner_orders", "runners"),
    results={
        "r1_weekly_signups": fleet.weekly_signups,
        "r2_pickup_minutes": pickups.pickup_minutes_per_pizza,
        "r3_prep_time_by_size": pickups.prep_time_by_size,
        "r4_customer_distance": trips.distance_per_pizza,
        "r5_duration_range": trips.duration_range,
        "r6_delivery_speed": trips.delivery_speed,
        "r7_success_rate": fleet.success_rate,
    },
    summary=fleet.courier_summary,
)
INGREDIENTS = Report(
    "ingredient_report",
    tables=(
        "customer_orders",
        "runner_orders",
        "pizza_names",
        "pizza_recipes",
        "pizza_toppings",
    ),
    results={
        "i1_standard_toppings": recipes.standard_toppings,
        "i2_top_extra": changes.top_extra,
        "i3_top_exclusion": changes.top_exclusion,
        "i4_order_labels": labels.pooled_pizza_labels,
        "i5_ingredient_lists": labels.pooled_ingredient_lists,
        "i6_ingredient_usage": usage.pooled_ingredient_usage,
    },
    summary=changes.topping_summary,
    storing=True,
)
PRICING = Report(
    "pricing_report",
    tables=("customer_orders", "runner_orders", "pizza_names"),
    results={
        "p1_revenue": profit.picked_up_revenue,
        "p2_revenue_with_extras": profit.picked_up_revenue_with_pooled_extras,
        "p5_net_profit": profit.picked_up_profit,
    },
    summary=profit.profit_summary,
    shared=(profit.takings,),
)
REPORTS = (LOYALTY, ORDER_METRICS, COURIERS, INGREDIENTS, PRICING)


def loyalty_report(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Publish the twelve spending and loyalty results, and return a summary per customer."""
    return LOYALTY.run(spark, source, output)


def order_metrics_report(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Publish the ten volume and delivery results, and return a summary per day."""
    return ORDER_METRICS.run(spark, source, output)


def courier_report(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Publish the seven sign-up, timing and success results, and return a summary per courier."""
    return COURIERS.run(spark, source, output)


def ingredient_report(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Publish the six recipe, label and usage results, and return a summary per topping."""
    return INGREDIENTS.run(spark, source, output)


def pricing_report(
    spark: SparkSession, source: Source, output: Location | None = None
) -> DataFrame:
    """Publish the three revenue and profit results, and return picked-up and delivered totals."""
    return PRICING.run(spark, source, output)


def run_all_reports(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Publish the results of all five reports, and return their names and row counts.

    Rerunning with the same ``run_id`` resumes the run and skips completed results. The default ID
    is derived from the source files, so an interrupted run resumes unless they have changed.
    """
    tables = open_tables(spark, source).storing()
    tables.require(BASE_TABLES)
    output_dir = output_folder(spark, output, "all-reports")
    manifest = Manifest(spark, output_dir, run_id or tables.version(BASE_TABLES))
    report_by_result = {name: report for report in REPORTS for name in report.results}

    def ensure_published(name: str) -> ManifestEntry:
        entry = manifest.finished(name)
        if entry is None:
            df = publish(
                report_by_result[name].results[name](spark, tables), output_dir, name
            )
            entry = ManifestEntry(name, report_by_result[name].name, df.count())
            manifest.record(entry)
        return entry

    with _cache_shared_tables(REPORTS, tables):
        entries = _run_concurrently(spark, ensure_published, report_by_result)
    return spark.createDataFrame(
        entries, "result_name string, report string, row_count bigint"
    )


@contextmanager
def _cache_shared_tables(reports: Iterable[Report], tables: Tables) -> Iterator[None]:
    cached_dfs = [
        build(tables).persist() for report in reports for build in report.shared
    ]
    try:
        yield
    finally:
        for df in cached_dfs:
            df.unpersist()


def _run_concurrently(
    spark: SparkSession, func: Callable[[str], _Outcome], names: Iterable[str]
) -> list[_Outcome]:
    """Call ``func`` for each name in the caller's job group. A failure cancels pending calls."""
    with ThreadPoolExecutor(CONCURRENT_RESULTS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), name) for name in names
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
