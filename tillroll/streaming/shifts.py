"""Streaming sessionization of courier pickups into shifts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.times import date_of, to_seconds
from tillroll.operators.intervals import with_run_start
from tillroll.orders.records import parse_dispatches
from tillroll.sources.feeds import AVAILABLE_NOW, Pace, run_stream
from tillroll.sources.files import Location
from tillroll.sources.outputs import output_folder
from tillroll.sources.store import KeyedTable, Store, Transaction
from tillroll.sources.tables import Source, open_tables

# Maximum gap between consecutive pickups in the same shift.
MAX_BREAK = timedelta(minutes=90)

# ``last_day`` enables data skipping: Spark pushes down Parquet filters on date, not timestamp_ntz.
COURIER_SHIFTS = KeyedTable(
    "courier_shifts",
    keys=("first_pickup", "runner_id"),
    columns="runner_id bigint, first_pickup timestamp_ntz, last_pickup timestamp_ntz, "
    "pickups bigint, last_day date",
)


def stream_courier_shifts(
    spark: SparkSession,
    source: Source,
    output: Location | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Sessionize each courier's pickups into shifts separated by gaps of over 90 minutes.

    A late-arriving pickup can extend a shift or merge two. Spark's session windows could handle
    this only by rewriting every shift in each batch.
    """
    dispatches = open_tables(spark, source).stream(
        "runner_orders", pace.files_per_batch
    )
    pickups = parse_dispatches(dispatches).select("runner_id", "pickup_at").dropna()
    store = Store(spark, output_folder(spark, output, "courier-shifts"))
    run_stream(pickups, store, _extend_shifts, pace)
    return store.read(COURIER_SHIFTS).drop("last_day")


def _extend_shifts(transaction: Transaction, pickups: DataFrame) -> None:
    """Sessionize a batch's pickups and merge them with existing shifts within ``MAX_BREAK``."""
    intervals = transaction.cache(_spans(pickups))
    cutoff_date = intervals.agg(date_of(F.min("first_pickup") - MAX_BREAK)).first()[0]
    existing = (
        transaction.store.read(COURIER_SHIFTS, F.col("last_day") >= F.lit(cutoff_date))
        .join(intervals, "runner_id", "left_semi")
        .select(*intervals.columns, F.lit(True).alias("is_stored"))
    )
    segments = with_run_start(
        existing.unionByName(intervals.withColumn("is_stored", F.lit(False))),
        key="runner_id",
        start="first_pickup",
        end="last_pickup",
        max_gap=MAX_BREAK,
        output="shift_start",
    )
    upserts = (
        transaction.cache(segments)
        .groupBy("runner_id", F.col("shift_start").alias("first_pickup"))
        .agg(
            F.max("last_pickup").alias("last_pickup"),
            F.sum("pickups").alias("pickups"),
            F.every("is_stored").alias("is_stored"),
        )
        .filter(~F.col("is_stored"))
    )
    deletes = segments.filter(
        F.col("is_stored") & (F.col("first_pickup") != F.col("shift_start"))
    )
    changes = upserts.unionByName(deletes.drop("shift_start"))
    changes_with_date = changes.withColumn("last_day", date_of("last_pickup"))
    transaction.upsert(COURIER_SHIFTS, changes_with_date, remove=F.col("is_stored"))


def _spans(pickups: DataFrame) -> DataFrame:
    """Aggregate each courier's pickups into one interval per time bucket.

    Pickups in a bucket of width ``MAX_BREAK`` always belong to the same shift. This leaves only a
    few rows to sort per courier and day, even for an account shared by an entire fleet.
    """
    bucket = F.floor(to_seconds("pickup_at") / MAX_BREAK.total_seconds())
    return (
        pickups.groupBy("runner_id", bucket.alias("slot"))
        .agg(
            F.min("pickup_at").alias("first_pickup"),
            F.max("pickup_at").alias("last_pickup"),
            F.count("*").alias("pickups"),
        )
        .drop("slot")
    )
