"""Stream new rows from a table and apply each micro-batch to a store exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.sources.files import join_path
from tillroll.sources.store import Store, Transaction

# Determines the chunk boundaries, so it must not change while a backlog is partially applied.
BACKLOG_STEPS = 3

BatchHandler = Callable[[Transaction, DataFrame], object]


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a streaming job.

    Without an ``interval``, the job processes all available data and returns. With one, such as
    ``"1 minute"``, it polls for new files at that interval until it is stopped.
    """

    interval: str | None = None
    files_per_batch: int = 1_000


AVAILABLE_NOW = Pace()


def run_stream(
    stream_df: DataFrame,
    store: Store,
    handler: BatchHandler,
    policy: Pace = AVAILABLE_NOW,
    backlog_order: Column | None = None,
) -> None:
    """Apply each micro-batch of the stateless ``stream_df`` to ``store`` using ``handler``.

    The checkpoint is kept in the store's directory. On restart, Spark replays the unfinished
    batch with the same batch ID, and the store tracks whether it was already committed.

    The first batch is the backlog that accumulated before the job first ran. If ``backlog_order``,
    an integer column, is given, the backlog is committed in ascending ranges of that column, so an
    interruption loses only the chunk in progress.
    """

    def apply_batch(batch_id: str, df: DataFrame) -> None:
        store.apply(batch_id, lambda transaction: handler(transaction, df))

    def process_batch(df: DataFrame, epoch_id: int) -> None:
        if epoch_id == 0 and backlog_order is not None:
            for step, chunk_df in enumerate(
                _split_into_ranges(df, backlog_order, BACKLOG_STEPS), start=1
            ):
                apply_batch(f"backlog-{step}", chunk_df)
        else:
            apply_batch(f"batch-{epoch_id}", df)

    trigger = (
        {"processingTime": policy.interval}
        if policy.interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", join_path(store.folder, "_checkpoint"))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _split_into_ranges(
    df: DataFrame, range_col: Column, num_ranges: int
) -> list[DataFrame]:
    """Split ``df`` into equal-width ranges of ``range_col``. Nulls go in the first range."""
    low, high = (
        bound or 0 for bound in df.agg(F.min(range_col), F.max(range_col)).first()
    )
    bounds = [
        low + (high - low) * step // num_ranges for step in range(1, num_ranges + 1)
    ]
    first_range = range_col.isNull() | (range_col <= bounds[0])
    other_ranges = [
        (range_col > start) & (range_col <= end)
        for start, end in zip(bounds, bounds[1:])
    ]
    return [df.filter(predicate) for predicate in (first_range, *other_ranges)]
