"""Grouping of overlapping or nearby time intervals into runs (gaps and islands)."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_run_start(
    intervals: DataFrame,
    key: str,
    start: str,
    end: str,
    max_gap: timedelta,
    output: str,
) -> DataFrame:
    """Add an ``output`` column with the start of the run that each interval belongs to.

    Intervals with the same key form a run if they overlap or are at most ``max_gap`` apart. Each
    key is sorted in a single task, so aggregate individual events into intervals first.
    """
    window = Window.partitionBy(key).orderBy(start, end)
    previous_max_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = previous_max_end.isNull() | (
        F.col(start) > previous_max_end + max_gap
    )
    marked = intervals.withColumn(output, F.when(is_run_start, F.col(start)))
    return marked.withColumn(output, F.max(output).over(window))
