"""Frequent itemset mining and approximate frequent values (heavy hitters)."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import ColumnOrName, as_column
from tillroll.functions.measures import sum_or_zero
from tillroll.operators.skew import skew_join
from tillroll.sources.outputs import materialize

# Per-task sketches are merged into this many intermediate groups before a final single-task merge.
_MERGE_GROUPS = 256


def frequent_itemsets(
    baskets: DataFrame, items: str, weight: str, min_support: Fraction
) -> DataFrame:
    """Return all itemsets found in at least ``min_support`` of the baskets, with total weights.

    The ``items`` column holds each basket as a sorted array of distinct items, and ``weight`` holds
    its frequency. Uses Apriori (Agrawal and Srikant, 1994): each pass extends the frequent itemsets
    by one item, until no candidate is frequent. Each pass is a join and a partial aggregation, so
    unlike in FP-growth no task has to hold all the baskets that contain a popular item.
    """
    prefixes = materialize(
        baskets.select(
            F.slice(items, 1, 0).alias(items), F.col(items).alias("_rest"), weight
        ),
        "baskets",
    )
    min_weight = math.ceil(min_support * prefixes.agg(sum_or_zero(weight)).first()[0])
    result = prefixes.select(items, weight).limit(0)
    while True:
        candidates = prefixes.select(
            "*", F.posexplode("_rest").alias("_position", "_item")
        ).select(
            F.concat(items, F.array("_item")).alias(items),
            F.slice("_rest", F.col("_position") + 2, F.size("_rest")).alias("_rest"),
            weight,
        )
        support_counts = candidates.groupBy(items).agg(F.sum(weight).alias(weight))
        frequent = materialize(
            support_counts.filter(F.col(weight) >= min_weight), "frequent-sets"
        )
        if frequent.isEmpty():
            return result
        result = result.unionByName(frequent)
        prefixes = skew_join(candidates, frequent.select(items), items, "left_semi")


def frequent_values(
    df: DataFrame, value: ColumnOrName, min_support: Fraction
) -> DataFrame:
    """Return each ``value`` making up at least ``min_support`` of the non-null values.

    Builds fixed-size sketches in a single pass, so the long tail of rare values is never shuffled.
    The returned ``count`` may overestimate by up to ``min_support / 2`` of the total, but never
    underestimates.
    """
    # The sketch's error is at most 3.5 / capacity of the total count.
    capacity = math.ceil(7 / min_support)
    k = math.ceil(2 / min_support)
    values = df.select(
        as_column(value).alias("value"),
        (F.spark_partition_id() % _MERGE_GROUPS).alias("part"),
    )
    sketches = values.groupBy("part").agg(
        F.expr(f"approx_top_k_accumulate(value, {capacity})").alias("sketch"),
        F.count("value").alias("values"),
    )
    # Spark cannot combine zero sketches; grouping by a constant yields no row for empty input.
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {capacity}), {k})"
    merged = sketches.groupBy(F.lit(True)).agg(
        F.expr(top_k_expr).alias("top"), F.sum("values").alias("values")
    )
    is_frequent = (
        F.col("count") * min_support.denominator
        >= F.col("values") * min_support.numerator
    )
    return (
        merged.select("values", F.inline("top"))
        .filter(F.isnotnull("item") & is_frequent)
        .select(F.col("item").alias("value"), "count")
    )
