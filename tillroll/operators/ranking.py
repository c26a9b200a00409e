"""Top-k selection, ranking, running totals and percentiles, per group or across a table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import ColumnOrName
from tillroll.functions.measures import ratio
from tillroll.operators.repeats import collapse_duplicates, expand_counts
from tillroll.operators.skew import skew_join

_BLOCKS_PER_MAGNITUDE = 64


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    ties: bool = False,
) -> DataFrame:
    """Return each group's first row by ``order_by``, or all top-ranked rows if ``ties`` is set.

    Without ties, each task emits one row per group, so groups can be any size. With ties, the
    input should be pre-aggregated; use :func:`earliest_rows` for raw facts.
    """
    rank = F.dense_rank() if ties else F.row_number()
    ranked = df.withColumn(
        "_place", rank.over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col("_place") == 1).drop("_place")


def earliest_rows(facts: DataFrame, key: str, time_col: str) -> DataFrame:
    """Return the earliest rows per key, including all ties. Null keys and times are dropped."""
    deduplicated = collapse_duplicates(facts.dropna(subset=[key, time_col]))
    return expand_counts(top_per_group(deduplicated, [key], [time_col], ties=True))


def top_rows(
    df: DataFrame, measure_col: str, keys: Sequence[str], k: int = 1
) -> DataFrame:
    """Return the top ``k`` rows by ``measure_col``, breaking ties by ascending keys, nulls last."""
    return df.orderBy(F.desc(measure_col), *map(F.asc_nulls_last, keys)).limit(k)


def top_by_count(
    df: DataFrame, keys: Sequence[str], k: int = 1, output: str = "count"
) -> DataFrame:
    """Return the ``k`` most frequent values of ``keys`` with their row counts."""
    return top_rows(df.groupBy(*keys).agg(F.count("*").alias(output)), output, keys, k)


def with_running_totals(
    df: DataFrame, sort_key: ColumnOrName, block_id: Column, totals: Mapping[str, str]
) -> DataFrame:
    """Add global running totals without a single-partition sort.

    ``df`` must have one row per non-null ``sort_key``, and ``totals`` maps each output column to
    the non-null column it sums. ``block_id`` partitions the sort keys into a bounded number of
    ascending ranges, such as days. Blocks are summed in parallel, then offset by the subtotals of
    the preceding blocks. ``df`` is read twice, so it should be cheap to compute.
    """
    blocks = df.withColumn("_block", block_id)
    frame = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    global_window = frame.orderBy("_block")
    block_window = frame.partitionBy("_block").orderBy(sort_key)
    offsets = (
        blocks.groupBy("_block")
        .agg(*[F.sum(column).alias(name) for name, column in totals.items()])
        .withColumns(
            {name: F.sum(name).over(global_window) - F.col(name) for name in totals}
        )
    )
    running_totals = {
        name: F.col(name) + F.sum(column).over(block_window)
        for name, column in totals.items()
    }
    return blocks.join(offsets, "_block").withColumns(running_totals).drop("_block")


def with_global_rank(
    df: DataFrame, value_col: str, descending: bool = False
) -> DataFrame:
    """Rank all rows by a numeric column. ``df`` is read twice, so it should be materialized.

    Adds ``rank``, one plus the number of strictly preceding rows, and ``running_value``, the
    cumulative sum of ``value_col`` including ties. Both are null when the value is null.
    """
    value_counts = (
        df.dropna(subset=value_col)
        .groupBy(value_col)
        .agg(F.count("*").alias("_tied"), F.sum(value_col).alias("_sum"))
    )
    sort_key = -F.col(value_col) if descending else F.col(value_col)
    # A log scale works without knowing the value range and yields at most a few thousand blocks.
    block_id = F.floor(F.asinh(sort_key) * _BLOCKS_PER_MAGNITUDE)
    cumulative = with_running_totals(
        value_counts, sort_key, block_id, {"_seen": "_tied", "running_value": "_sum"}
    )
    rank = F.col("_seen") - F.col("_tied") + 1
    value_ranks = cumulative.select(value_col, rank.alias("rank"), "running_value")
    return skew_join(df, value_ranks, value_col, "left")


def mean_and_median(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Compute the ``count``, ``mean`` and exact ``median`` of non-null integer values per key.

    The median is computed from a histogram, so its cost depends on the number of distinct values
    in a group rather than the number of rows.
    """
    lower = F.min(F.when(F.col("last") * 2 >= F.col("size"), F.col(value_col)))
    upper = F.min(F.when(F.col("last") * 2 > F.col("size"), F.col(value_col)))
    histogram = _histogram(df, key, value_col)
    return histogram.groupBy(key).agg(
        F.sum("weight").alias("count"),
        ratio(F.sum(F.col(value_col) * F.col("weight")), F.sum("weight")).alias("mean"),
        ratio(lower + upper, F.lit(2)).alias("median"),
    )


def percentiles(
    df: DataFrame, key: str, value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the ``count`` and nearest-rank percentiles for each key with non-null values."""
    meets_quantile = {
        name: F.col("last") >= F.col("size") * q for name, q in quantiles.items()
    }
    histogram = _histogram(df, key, value_col)
    return histogram.groupBy(key).agg(
        F.sum("weight").alias("count"),
        *[
            F.min(F.when(meets_quantile[name], F.col(value_col))).alias(name)
            for name in quantiles
        ],
    )


def _histogram(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Compute each value's count (``weight``), cumulative count (``last``) and group ``size``."""
    # Drop nulls after aggregating, because filtering first would evaluate the value twice.
    value_counts = df.groupBy(key, value_col).agg(F.count(value_col).alias("weight"))
    window = Window.partitionBy(key)
    return value_counts.filter(F.col("weight") > 0).withColumns(
        {
            "last": F.sum("weight").over(window.orderBy(value_col)),
            "size": F.sum("weight").over(window),
        }
    )
