"""Write results and materialize intermediate tables that survive executor loss."""

import uuid
from typing import NamedTuple

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.files import Location, SharedFile, join_path


class BucketSpec(NamedTuple):
    """A table's bucketing column (``key``) and number of buckets (``many``)."""

    key: str
    many: int


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new location inside the shared folder that ``spark.checkpoint.dir`` names.

    Where that is unset, a local session uses the working folder that Spark keeps for it below
    ``spark.local.dir`` and removes at its end. A cluster does not, because its machines would each
    see a different one.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = f"file:{SparkFiles.getRootDirectory()}"
    return join_path(
        root, "tillroll", sc.applicationId, f"{purpose}-{uuid.uuid4().hex[:12]}"
    )


def output_folder(spark: SparkSession, output: Location | None, job_name: str) -> str:
    """Return ``output`` if given, otherwise a new scratch path for a one-off run."""
    return scratch_folder(spark, job_name) if output is None else join_path(output)


def require_distinct_locations(
    spark: SparkSession, source: Location, output: Location
) -> None:
    """Raise ``ValueError`` if the locations are the same, so a job cannot overwrite its input."""
    if SharedFile(spark, source).uri() == SharedFile(spark, output).uri():
        raise ValueError(
            f"{output} holds the input, so it cannot be the output as well"
        )


def publish(rows: DataFrame, output_dir: Location, table_name: str) -> DataFrame:
    """Write or overwrite the Parquet table ``table_name`` in ``output_dir``, and read it back."""
    location = join_path(output_dir, table_name)
    rows.write.mode("overwrite").parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def write_buckets(
    rows: DataFrame, location: str, buckets: BucketSpec, **options: str
) -> DataFrame:
    """Write and read back a new bucketed table, for shuffle-free joins and grouping on its key.

    Each task writes one file per bucket it has rows for, so ``rows`` should already be partitioned
    by the key. Spark reads bucketing metadata only from the catalog, so the table is registered
    there until it has been loaded.
    """
    spark = rows.sparkSession
    table_name = f"tillroll_{uuid.uuid4().hex}"
    num_buckets = min(
        buckets.many, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    writer = rows.write.bucketBy(num_buckets, buckets.key)
    try:
        writer.saveAsTable(table_name, "parquet", path=location, **options)
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def materialize(
    rows: DataFrame, purpose: str, buckets: BucketSpec | None = None
) -> DataFrame:
    """Write ``rows`` to a shared scratch table and read it back, so it is computed only once.

    Unlike caching, this truncates the lineage, survives executor loss, and gives the optimizer
    accurate size statistics. The table is written to a new directory and deleted when the
    application exits.
    """
    spark = rows.sparkSession
    location = scratch_folder(spark, purpose)
    if buckets is None:
        rows.write.mode("errorifexists").parquet(location)
        materialized_df = spark.read.schema(rows.schema).parquet(location)
    else:
        materialized_df = write_buckets(rows, location, buckets)
    SharedFile(spark, location).remove_at_exit()
    return materialized_df
