"""Collapse duplicate rows into one row with a count, and expand them again.

This lets ranking and sorting process each distinct row only once. Rows with a ``COUNT`` column
are called *counted* rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COUNT = "_count"
CHUNK = "_chunk"
# Maximum copies of a row per chunk; larger counts are split across tasks.
CHUNK_ROWS = 100_000
# Counts up to this limit are expanded without a shuffle, growing a task by at most this factor.
SMALL_COUNT = 8


def has_counts(rows: DataFrame) -> bool:
    return COUNT in rows.columns


def weight(rows: DataFrame) -> Column:
    """Return the number of original rows that each row represents."""
    return F.col(COUNT) if has_counts(rows) else F.lit(1)


def collapse_duplicates(rows: DataFrame) -> DataFrame:
    """Deduplicate rows and add their ``COUNT``. Already counted rows are returned unchanged."""
    if has_counts(rows):
        return rows
    return rows.groupBy(*rows.columns).agg(F.count("*").alias(COUNT))


def expand_counts(rows: DataFrame) -> DataFrame:
    """Replicate each row ``COUNT`` times."""
    chunks = split_large_counts(rows)
    # Set the partition count explicitly, or Spark would coalesce based on the pre-expansion size.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return expand_chunks(chunks.repartition(num_partitions, *chunks.columns))


def expand_counts_locally(rows: DataFrame) -> DataFrame:
    """Expand rows like :func:`expand_counts`, but shuffle only those with a large count.

    ``rows`` is read twice, so it should come from a materialized table without a shuffle.
    """
    is_small = F.col(COUNT) <= SMALL_COUNT
    return expand_chunks(split_large_counts(rows.filter(is_small))).unionByName(
        expand_counts(rows.filter(~is_small))
    )


def split_large_counts(rows: DataFrame) -> DataFrame:
    """Split each large ``COUNT`` across multiple rows, identified by ``CHUNK``."""
    offsets = F.sequence(F.lit(0), F.col(COUNT) - 1, F.lit(CHUNK_ROWS))
    chunk_size = F.least(F.col(COUNT) - F.col(CHUNK), F.lit(CHUNK_ROWS)).cast("int")
    return rows.withColumn(CHUNK, F.explode(offsets)).withColumn(COUNT, chunk_size)


def expand_chunks(chunks: DataFrame) -> DataFrame:
    """Expand the output of :func:`split_large_counts` without a shuffle, preserving row order."""
    copies = F.explode(F.array_repeat(F.lit(True), F.col(COUNT)))
    return chunks.withColumn(CHUNK, copies).drop(COUNT, CHUNK)
