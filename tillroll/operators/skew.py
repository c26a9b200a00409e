"""Skew-aware joins and sorts that avoid sending all rows of a hot key to one task.

Hot keys are salted with the input partition ID. Unlike a hash of the row values, this also
distributes identical rows, and unlike a random salt, it is deterministic when a failed task is
retried.
"""

import math
from collections.abc import Sequence
from threading import Lock
from typing import Literal
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.repeats import COUNT, collapse_duplicates
from tillroll.sources.outputs import BucketSpec, materialize

# Approximate row count at which a key is considered hot.
HOT_KEY_ROWS = 10_000
# Any key outside the 1,000 most frequent holds less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000
# Fraction of rows sampled to estimate key frequencies.
PROBE_FRACTION = 0.01
# On-disk input size per sort or aggregation task. The in-memory size is many times larger.
TASK_INPUT_BYTES = 16 << 20
# A bucket's task runs several operations in one stage, so it gets fewer rows than a post-shuffle task.
BUCKET_ROWS = 250_000
MAX_BUCKETS_PER_PARTITION = 4

_SALT = "_salt"

_hot_key_cache: WeakKeyDictionary[DataFrame, dict[tuple[str, ...], Column | None]] = (
    WeakKeyDictionary()
)
_hot_key_lock = Lock()


def is_broadcastable(rows: DataFrame) -> bool:
    """Check whether the estimated size is within the session's broadcast join threshold."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= _broadcast_limit(rows.sparkSession)


def hot_key_condition(facts: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the hot keys of ``facts``, or ``None`` if there are none.

    Frequencies are sampled in one scan of the key columns, and the result is cached for the
    lifetime of ``facts``. Sampling only affects partitioning: misclassified keys still join in full.
    """
    with _hot_key_lock:
        cached_conditions = _hot_key_cache.setdefault(facts, {})
        if tuple(keys) not in cached_conditions:
            cached_conditions[tuple(keys)] = _probe(facts, keys)
        return cached_conditions[tuple(keys)]


def _probe(facts: DataFrame, keys: Sequence[str]) -> Column | None:
    if facts.isStreaming or _input_bytes(facts) <= _broadcast_limit(facts.sparkSession):
        return None
    schema = facts.schema
    key_hash = F.xxhash64(*[F.col(key).try_cast(schema[key].dataType) for key in keys])
    hot_keys = (
        facts.select(key_hash.alias("fingerprint"))
        .sample(PROBE_FRACTION, seed=1)
        .groupBy("fingerprint")
        .count()
        .filter(F.col("count") >= HOT_KEY_ROWS * PROBE_FRACTION)
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    )
    return key_hash.isin([row.fingerprint for row in hot_keys]) if hot_keys else None


def skew_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: Literal["inner", "left", "left_semi", "left_anti"] = "inner",
) -> DataFrame:
    """Join ``facts``, whose keys may be skewed, to a table with one or a few rows per key.

    If ``dimension`` is small, Spark broadcasts it and ``facts`` is not shuffled. Otherwise both
    sides are shuffled: hot keys are salted across all partitions, and only their matching rows in
    ``dimension`` are replicated for each salt value.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copied rows")
    join_keys = [on] if isinstance(on, str) else list(on)
    is_hot = (
        None if is_broadcastable(dimension) else hot_key_condition(facts, join_keys)
    )
    if is_hot is None:
        return facts.join(dimension, join_keys, how)
    num_salts = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    exploded_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    return (
        facts.withColumn(_SALT, salt)
        .join(dimension.withColumn(_SALT, exploded_salts), [*join_keys, _SALT], how)
        .drop(_SALT)
    )


def repartition_with_counts(
    facts: DataFrame, key: str, tasks: int | None = None
) -> DataFrame:
    """Repartition by ``key`` into partitions of bounded size, adding a ``COUNT`` column.

    Duplicate rows of hot keys are collapsed first. All other rows get a count of 1.
    """
    is_hot = hot_key_condition(facts, [key])
    counted = facts.withColumn(COUNT, F.lit(1).cast("long"))
    if is_hot is not None:
        counted = counted.filter(~is_hot).unionByName(
            collapse_duplicates(facts.filter(is_hot))
        )
    return counted.repartition(tasks or task_count(facts), key)


def store_counted(facts: DataFrame, purpose: str, key: str) -> DataFrame:
    """Materialize the distinct rows with their ``COUNT``, bucketed by ``key``.

    Downstream aggregations, windows and joins on that key need no further shuffle.
    """
    bucket_spec = BucketSpec(key, bucket_count(facts))
    repartitioned = repartition_with_counts(facts, key, bucket_spec.many)
    counted = repartitioned.groupBy(*facts.columns).agg(F.sum(COUNT).alias(COUNT))
    return materialize(counted, purpose, bucket_spec)


def bucket_count(rows: DataFrame, rows_per_bucket: int | None = None) -> int:
    """Choose a bucket count for ``rows``, capped at a few buckets per shuffle partition."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_buckets = max(
        task_count(rows), math.ceil(rows.count() / (rows_per_bucket or BUCKET_ROWS))
    )
    return min(target_buckets, MAX_BUCKETS_PER_PARTITION * num_partitions)


def task_count(rows: DataFrame) -> int:
    """Choose a task count for ``rows``, capped at the session's number of shuffle partitions.

    By default, Spark sizes tasks by compressed bytes, which gives each millions of narrow rows.
    """
    spark = rows.sparkSession
    target_tasks = max(
        spark.sparkContext.defaultParallelism, _input_bytes(rows) // TASK_INPUT_BYTES
    )
    return min(target_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))


def sort_skewed(rows: DataFrame, *columns: str, tasks: int | None = None) -> DataFrame:
    """Sort globally with a salt, so rows with the same sort key can span multiple partitions.

    ``tasks`` sets the partition count. If omitted, Spark sizes partitions by compressed bytes.
    """
    salted = rows.withColumn(_SALT, F.spark_partition_id())
    sort_cols = [*columns, _SALT]
    if tasks is None:
        return salted.orderBy(*sort_cols).drop(_SALT)
    return (
        salted.repartitionByRange(tasks, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .drop(_SALT)
    )


def _broadcast_limit(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _input_bytes(rows: DataFrame) -> int:
    """Estimate the total size in bytes of the source tables in the query plan of ``rows``."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )
