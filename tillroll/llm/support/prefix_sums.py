"""Distributed prefix sums within arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import ColumnOrName, as_column
from tillroll.llm.support.scratch import store


def with_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value: ColumnOrName,
    output: str,
) -> DataFrame:
    """Add the exclusive prefix sum of ``value``, grouped by ``keys`` and ordered by ``order_by``.

    Rows are range-partitioned evenly, so a large group spans many tasks and only one subtotal per
    range is propagated. Null keys are grouped like any other value. ``df`` is evaluated twice, so
    it should be cheap to compute.
    """
    partitioned = df.repartitionByRange(*keys, *order_by)
    blocks = store("ranges", partitioned.withColumn("_block", F.spark_partition_id()))
    blocks = blocks.withColumn(
        "_block", F.struct(*keys, F.col("_block").alias("_number"))
    )
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    group_window = preceding.partitionBy(
        *[F.col("_block")[key] for key in keys]
    ).orderBy("_block._number")
    block_window = preceding.partitionBy("_block").orderBy(*order_by)
    offsets = (
        blocks.groupBy("_block")
        .agg(F.sum(value).alias(output))
        .withColumn(output, F.zeroifnull(F.sum(output).over(group_window)))
    )
    local_sum = F.zeroifnull(F.sum(as_column(value)).over(block_window))
    return (
        blocks.join(offsets, "_block")
        .withColumn(output, F.col(output) + local_sum)
        .drop("_block")
    )
