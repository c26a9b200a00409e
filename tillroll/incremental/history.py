"""Dispatch version history (SCD Type 2), for auditing past figures after corrections.

Versions are immutable and stored once. Version numbers and ``valid_to`` are derived from each
order's other versions at read time, so late-arriving updates require no rewrites.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.measures import null_to_zero
from tillroll.functions.times import date_of
from tillroll.incremental.dispatches import (
    DISPATCHES,
    INITIAL_BATCH_ID,
    start_from,
    get_latest_updates,
)
from tillroll.sources.feeds import AVAILABLE_NOW, Pace, run_stream
from tillroll.sources.files import Location
from tillroll.sources.outputs import output_folder
from tillroll.sources.schemas import DISPATCH_COLUMNS
from tillroll.sources.store import KeyedTable, Store, Transaction
from tillroll.sources.tables import Source, open_tables

VERSIONS = KeyedTable(
    "dispatch_versions", ("order_id", "update_id"), DISPATCHES.columns
)


def dispatch_history(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    pace: Pace = AVAILABLE_NOW,
    as_of: datetime | None = None,
) -> DataFrame:
    """Process new change feed files and return the updated dispatch history.

    If ``as_of`` is set, return a point-in-time snapshot of the dispatch table instead.
    """
    tables = open_tables(spark, source)
    updates_stream = tables.stream("runner_order_updates", pace.files_per_batch)
    store = Store(spark, output_folder(spark, output, "dispatch-history"))
    load_initial_snapshot = partial(
        start_from, dispatches=tables["runner_orders"], table=VERSIONS
    )
    store.apply(INITIAL_BATCH_ID, load_initial_snapshot)
    run_stream(
        updates_stream, store, add_versions, pace, backlog_order=F.col("update_id")
    )
    return (
        read_dispatch_history(store)
        if as_of is None
        else read_dispatches_as_of(store, as_of)
    )


def add_versions(transaction: Transaction, updates: DataFrame) -> None:
    """Deduplicate and upsert a batch of updates. A redelivered update overwrites its stored row."""
    transaction.upsert(VERSIONS, updates.distinct())


def read_dispatch_history(store: Store) -> DataFrame:
    """Return each order's versions, numbered from 1, with their validity intervals.

    Versions are partitioned by order and day to avoid skew from frequently updated orders.
    """
    # Wrap the date in a struct to make the join null-safe, as initial versions have a null date.
    versions_df = store.read(VERSIONS).withColumn(
        "day", F.struct(date_of("updated_at"))
    )
    order_window = Window.partitionBy("order_id").orderBy("day")
    prior_days_window = order_window.rowsBetween(Window.unboundedPreceding, -1)
    daily_offsets_df = (
        versions_df.groupBy("order_id", "day")
        .agg(F.count("*").alias("count"), F.min("updated_at").alias("first"))
        .select(
            "order_id",
            "day",
            null_to_zero(F.sum("count").over(prior_days_window)).alias("earlier"),
            F.lead("first").over(order_window).alias("next_first"),
        )
    )
    intraday_window = Window.partitionBy("order_id", "day").orderBy(
        "updated_at", "update_id"
    )
    return versions_df.join(daily_offsets_df, ["order_id", "day"]).select(
        "order_id",
        (F.col("earlier") + F.row_number().over(intraday_window)).alias("version"),
        "update_id",
        F.col("updated_at").alias("valid_from"),
        F.coalesce(F.lead("updated_at").over(intraday_window), "next_first").alias(
            "valid_to"
        ),
        "is_deleted",
        *DISPATCH_COLUMNS,
    )


def read_dispatches_as_of(store: Store, as_of: datetime) -> DataFrame:
    """Return the dispatch snapshot at a wall-clock time, with the ``runner_orders`` schema."""
    as_of_filter = F.isnull("updated_at") | (
        F.col("updated_at") <= F.lit(str(as_of)).cast("timestamp_ntz")
    )
    snapshot_df = get_latest_updates(store.read(VERSIONS, as_of_filter)).filter(
        ~F.col("is_deleted")
    )
    return snapshot_df.select("order_id", *DISPATCH_COLUMNS)
