"""Helpers for running NumPy code on Arrow batches and bounded groups of rows."""

import math
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Batches = Iterator[pa.RecordBatch]

# Minimum group size, as a fraction of a full group, when splitting work to use all cores.
_SMALLEST_SHARE = 1 / 16
_LARGE_ARRAY_BYTES = 31 << 20


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    _add_library_to_worker_path(df.sparkSession)
    return df.mapInArrow(lambda batches: _run(func, batches), schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[int, pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Call ``func`` with each value of ``key`` and its rows. Each group must fit in memory."""
    _add_library_to_worker_path(df.sparkSession)
    grouped = df.groupBy(key)
    return grouped.applyInArrow(
        lambda keys, group: _run(func, keys[0].as_py(), group), schema
    )


def map_group_pairs(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[int, pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup by ``key`` and call ``func`` with each key value and its rows from both sides."""
    _add_library_to_worker_path(left.sparkSession)
    cogrouped = left.groupBy(key).cogroup(right.groupBy(key))
    return cogrouped.applyInArrow(
        lambda keys, a, b: _run(func, keys[0].as_py(), a, b), schema
    )


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema of int, long, string or binary columns to an Arrow schema."""
    types = {
        "int": pa.int32(),
        "long": pa.int64(),
        "string": pa.string(),
        "binary": pa.binary(),
    }
    return pa.schema(
        [(name, types[dtype]) for name, dtype in map(str.split, schema.split(","))]
    )


def group_count(spark: SparkSession, total_size: float, max_group_size: int) -> int:
    """Choose how many groups of at most ``max_group_size`` to split ``total_size`` units into."""
    max_useful_groups = math.ceil(total_size / (max_group_size * _SMALLEST_SHARE))
    parallelism = min(spark.sparkContext.defaultParallelism, max_useful_groups)
    return max(1, parallelism, math.ceil(total_size / max_group_size))


def _run(func: Callable, *args: object) -> Batches | pa.Table:
    """Warm up the C allocator, then call ``func``.

    Freeing one large array makes the allocator reuse memory for smaller ones. Otherwise it requests
    new pages from the OS for every temporary array, which takes a fifth of the runtime.
    """
    np.empty(_LARGE_ARRAY_BYTES, np.uint8)
    return func(*args)


def _add_library_to_worker_path(spark: SparkSession) -> None:
    """In local mode, let Python workers import the library from the same path as the driver."""
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        sc.environment.setdefault("PYTHONPATH", str(Path(__file__).parents[3]))
