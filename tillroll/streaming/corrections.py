"""Streaming order status and courier success rates from the dispatch corrections feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.couriers.fleet import success_rate_percent
from tillroll.functions.fulfilment import dispatch_status, is_delivered
from tillroll.functions.measures import sum_or_zero
from tillroll.incremental.dispatches import INITIAL_BATCH_ID, merge_updates, start_from
from tillroll.sources.feeds import AVAILABLE_NOW, Pace, run_stream
from tillroll.sources.files import Location
from tillroll.sources.outputs import output_folder
from tillroll.sources.store import KeyedTable, Store, Transaction
from tillroll.sources.tables import Source, open_tables

DISPATCH_STATE = KeyedTable(
    "dispatch_state",
    keys=("order_id",),
    columns="order_id bigint, update_count bigint, update_id bigint, updated_at timestamp_ntz, "
    "runner_id bigint, status string",
)
COURIER_SUCCESS = KeyedTable(
    "courier_success",
    keys=("runner_id",),
    columns="runner_id bigint, total_orders bigint, successful_deliveries bigint, "
    "success_rate_percent decimal(5,2)",
)

_COUNTED_UPDATES = KeyedTable(
    "counted_updates", keys=("update_id",), columns="update_id bigint"
)


def stream_dispatch_state(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the latest status and deduplicated update count for each corrected order."""
    status = F.when(F.col("is_deleted"), "deleted").otherwise(dispatch_status())
    updates = (
        open_tables(spark, source)
        .stream("runner_order_updates", pace.files_per_batch)
        .select(
            "order_id", "update_id", "updated_at", "runner_id", status.alias("status")
        )
    )
    store = Store(spark, output_folder(spark, output, "dispatch-state"))
    run_stream(updates, store, _upsert_dispatch_state, pace)
    return store.read(DISPATCH_STATE)


def stream_courier_success(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain courier success rates as corrections reassign, cancel or delete orders.

    Counts are initialized from ``runner_orders``. Each correction retracts the order's previous
    dispatch and adds the new one, which avoids recomputing a courier's full history.
    """
    tables = open_tables(spark, source)
    updates = tables.stream("runner_order_updates", pace.files_per_batch)
    store = Store(spark, output_folder(spark, output, "courier-success"))
    store.apply(
        INITIAL_BATCH_ID,
        partial(_initialize_success_rates, dispatches=tables["runner_orders"]),
    )
    run_stream(updates, store, _correct_success_rates, pace)
    return store.read(COURIER_SUCCESS)


def _upsert_dispatch_state(transaction: Transaction, updates: DataFrame) -> None:
    flagged = transaction.mark_new(_COUNTED_UPDATES, updates.distinct())
    new_updates = (
        flagged.filter("is_new").drop("is_new").withColumn("update_count", F.lit(1))
    )
    latest_update = F.max(F.struct("updated_at", "update_id", "runner_id", "status"))
    states = (
        transaction.lookup(DISPATCH_STATE, new_updates)
        .unionByName(new_updates)
        .groupBy("order_id")
        .agg(F.sum("update_count").alias("update_count"), latest_update.alias("winner"))
    )
    transaction.upsert(
        DISPATCH_STATE, states.select("order_id", "update_count", "winner.*")
    )


def _initialize_success_rates(transaction: Transaction, dispatches: DataFrame) -> None:
    start_from(transaction, dispatches)
    _upsert_success_rates(transaction, dispatches.withColumn("sign", F.lit(1)))


def _correct_success_rates(transaction: Transaction, updates: DataFrame) -> None:
    before, after = merge_updates(transaction, updates)
    changes = before.withColumn("sign", F.lit(-1)).unionByName(
        after.withColumn("sign", F.lit(1))
    )
    _upsert_success_rates(transaction, changes.filter(~F.col("is_deleted")))


def _upsert_success_rates(
    transaction: Transaction, signed_dispatches: DataFrame
) -> None:
    increments = signed_dispatches.groupBy("runner_id").agg(
        sum_or_zero("sign").alias("total_orders"),
        sum_or_zero("sign", is_delivered()).alias("successful_deliveries"),
    )
    counts = transaction.added_to_stored(COURIER_SUCCESS, increments)
    rates = counts.select("*", success_rate_percent())
    transaction.upsert(COURIER_SUCCESS, rates, remove=F.col("total_orders") == 0)
