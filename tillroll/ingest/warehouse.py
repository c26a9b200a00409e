"""Load the source tables into a catalog database for repeated analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.skew import hot_key_condition
from tillroll.sources.files import Location, SharedFile, join_path
from tillroll.sources.schemas import BASE_TABLES, ORDER_TABLES
from tillroll.sources.tables import Source, open_tables


def load_warehouse(
    spark: SparkSession,
    source: Source,
    output: Location,
    database: str = "tillroll",
    buckets: int = 256,
) -> DataFrame:
    """Copy the base tables into a new database, bucketing both order tables by ``order_id``.

    Joining lines to dispatches is the largest shuffle in most delivery analyses, and jobs that read
    ``catalog:<database>`` avoid it. Each bucket is read by a single task, so set ``buckets`` high
    enough to keep each under about 1 GB. For the same reason, a table with a hot ``order_id`` is
    left unbucketed. Returns the bucket count of each table.
    """
    tables = open_tables(spark, source)
    tables.require(BASE_TABLES)
    if SharedFile(spark, output).names():
        raise FileExistsError(f"{output} is not empty")
    spark.sql("CREATE DATABASE IDENTIFIER(?)", [database])
    layout = []
    for name in BASE_TABLES:
        df = tables[name]
        should_bucket = (
            name in ORDER_TABLES and hot_key_condition(df, ["order_id"]) is None
        )
        if should_bucket:
            writer = df.repartition(buckets, "order_id").write.bucketBy(
                buckets, "order_id"
            )
        else:
            writer = df.write
        writer.saveAsTable(
            f"{database}.{name}", format="parquet", path=join_path(output, name)
        )
        layout.append((name, buckets if should_bucket else None))
    return spark.createDataFrame(layout, "table_name string, buckets int")
