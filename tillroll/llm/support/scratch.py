"""Intermediate tables for multi-step jobs that need to free disk space as they run."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.files import SharedFile
from tillroll.sources.outputs import BucketSpec, scratch_folder, write_buckets

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Spark sorts each task's rows by bucket in memory unless concurrent file writers are enabled.
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 16
_WRITER_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(32 << 20),
    # By default Parquet checks buffer sizes only every 100 rows, but one row can be megabytes.
    "parquet.page.size.row.check.min": "1",
}

_table_folders: WeakKeyDictionary[DataFrame, SharedFile] = WeakKeyDictionary()
_conf_lock = Lock()


def store(label: str, *dfs: DataFrame) -> DataFrame:
    """Write ``dfs`` sequentially to one new table in the shared scratch folder and return it.

    The table truncates the lineage and survives executor loss. Each DataFrame's shuffle files are
    cleaned up once it is written, so only one set of them occupies disk at a time.
    """
    spark = dfs[0].sparkSession
    location = scratch_folder(spark, label)
    with _shuffle_cleanup_enabled(spark):
        for df in dfs:
            df.write.mode("append").options(**_WRITER_OPTIONS).parquet(location)
    return _track_table(spark.read.schema(dfs[0].schema).parquet(location), location)


def store_by_address(label: str, df: DataFrame, num_addresses: int) -> DataFrame:
    """Like :func:`store`, but bucket by ``address`` so that later grouping avoids a shuffle."""
    spark = df.sparkSession
    location = scratch_folder(spark, label)
    # Extra buckets reduce hash collisions when there are few addresses.
    num_buckets = min(
        2 * num_addresses, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    with _shuffle_cleanup_enabled(spark), _override_conf(
        spark, _OPEN_FILES, "0", str(_MAX_OPEN_FILES)
    ):
        table = write_buckets(
            df, location, BucketSpec("address", num_buckets), **_WRITER_OPTIONS
        )
    return _track_table(table, location)


def discard(*tables: DataFrame) -> None:
    """Delete scratch tables created by this module. They must not be read afterwards."""
    for table in tables:
        _table_folders.pop(table).remove()


def _track_table(table: DataFrame, location: str) -> DataFrame:
    _table_folders[table] = SharedFile(table.sparkSession, location)
    _table_folders[table].remove_at_exit()
    return table


def _shuffle_cleanup_enabled(spark: SparkSession) -> AbstractContextManager[None]:
    return _override_conf(spark, _SHUFFLE_CLEANUP, "false", "true")


@contextmanager
def _override_conf(
    spark: SparkSession, setting: str, off: str, on: str
) -> Iterator[None]:
    """Temporarily enable a Spark setting if it is off. Only the thread that set it restores it."""
    with _conf_lock:
        if was_off := spark.conf.get(setting) == off:
            spark.conf.set(setting, on)
    try:
        yield
    finally:
        if was_off:
            with _conf_lock:
                spark.conf.set(setting, off)
