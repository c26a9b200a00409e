"""Current dispatch state per order, maintained from a CDC feed of inserts, updates and deletes.

The latest update for each order is kept, with ties broken by the highest update id. Each stored
row, including tombstones, records the update that produced it, so merges are idempotent and
tolerate out-of-order updates.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.ranking import top_per_group
from tillroll.sources.feeds import AVAILABLE_NOW, Pace, run_stream
from tillroll.sources.files import Location
from tillroll.sources.outputs import output_folder
from tillroll.sources.schemas import DISPATCH_COLUMNS
from tillroll.sources.store import KeyedTable, Store, Transaction
from tillroll.sources.tables import Source, open_tables

DISPATCHES = KeyedTable(
    "dispatches",
    keys=("order_id",),
    columns="order_id bigint, runner_id bigint, pickup_time string, distance string, "
    "duration string, cancellation string, update_id bigint, updated_at timestamp_ntz, "
    "is_deleted boolean",
)
INITIAL_BATCH_ID = "start"


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest record for each order.

    Initial snapshot rows have a null ``updated_at``, so any update supersedes them.
    """
    return top_per_group(
        updates, ["order_id"], [F.desc("updated_at"), F.desc("update_id")]
    )


def start_from(
    transaction: Transaction, dispatches: DataFrame, table: KeyedTable = DISPATCHES
) -> None:
    """Load the initial snapshot of the dispatches into ``table``."""
    cdc_defaults = {
        "update_id": F.lit(None),
        "updated_at": F.lit(None),
        "is_deleted": F.lit(False),
    }
    transaction.upsert(table, dispatches.withColumns(cdc_defaults))


def merge_updates(
    transaction: Transaction, updates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Merge a batch of updates and return the affected orders' rows before and after the merge."""
    incoming_df = transaction.cache(get_latest_updates(updates))
    before_df = transaction.cache(transaction.lookup(DISPATCHES, incoming_df))
    after_df = get_latest_updates(before_df.unionByName(incoming_df))
    transaction.upsert(DISPATCHES, after_df)
    return before_df, after_df


def current_dispatches(store: Store) -> DataFrame:
    """Return the current, non-deleted dispatches with the ``runner_orders`` schema."""
    return (
        store.read(DISPATCHES)
        .filter(~F.col("is_deleted"))
        .select("order_id", *DISPATCH_COLUMNS)
    )


def merge_dispatch_updates(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Merge the change feed into the stored dispatch table and return the current dispatches.

    The first run bootstraps from ``runner_orders``. Later runs read only the feed's new files.
    """
    tables = open_tables(spark, source)
    updates_stream = tables.stream("runner_order_updates", pace.files_per_batch)
    store = Store(spark, output_folder(spark, output, "dispatches"))
    store.apply(
        INITIAL_BATCH_ID, partial(start_from, dispatches=tables["runner_orders"])
    )
    run_stream(
        updates_stream, store, merge_updates, pace, backlog_order=F.col("update_id")
    )
    return current_dispatches(store)
