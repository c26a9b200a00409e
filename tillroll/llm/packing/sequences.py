"""Packing token pieces into fixed-capacity sequences."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.packing.grouping import Placement, plan_packing
from tillroll.llm.support.prefix_sums import with_prefix_sum
from tillroll.llm.support.scratch import discard, store
from tillroll.operators.skew import skew_join

MAX_BROADCAST_PLACEMENTS = 500_000


def pack_pieces(
    pieces: DataFrame, capacity: int, groups: int = 64, small_fraction: float = 0.25
) -> DataFrame:
    """Bin-pack pieces into sequences of ``capacity`` tokens using linear grouping.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length``; a length that is null or outside 1 to
    ``capacity`` raises ``ValueError``. All columns are kept, and ``sequence_id`` and ``offset`` are
    added or replaced. Sequences have no gaps. Duplicate rows are placed separately, and pieces of
    equal length are assigned in order of a hash of their id.

    Only the length histogram is collected to the driver. Each piece is matched to the plan by its
    rank within its length. See :func:`.plan_packing` for ``groups`` and ``small_fraction``.
    """
    if groups < 1 or not 0 < small_fraction <= 1:
        raise ValueError(
            "there must be a group, and small_share must be above 0 and at most 1"
        )
    keyed = pieces.drop("sequence_id", "offset").select(
        F.col("length").cast("long"),
        F.xxhash64("doc_id", "piece").alias("lot"),
        F.struct("*").alias("row"),
    )
    keyed = store("pieces", keyed)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(keyed.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces have no length between 1 and {capacity}"
        )
    ranked = with_prefix_sum(keyed, ["length"], ["lot"], F.lit(1), "rank")
    discard(keyed)

    plan = np.array(plan_packing(counts, capacity, groups, small_fraction), np.int64)
    plan = pa.table(
        list(plan.reshape(-1, len(Placement._fields)).T), list(Placement._fields)
    )
    placements = pieces.sparkSession.createDataFrame(plan)
    if len(plan) <= MAX_BROADCAST_PLACEMENTS:
        joined = ranked.join(F.broadcast(placements), "length")
    else:
        joined = skew_join(ranked, placements, "length")
    index = F.col("rank") - F.col("first")
    per_sequence = F.col("per_sequence")
    return joined.filter((index >= 0) & (index < F.col("count"))).select(
        "row.*",
        (F.col("sequence") + F.call_function("div", index, per_sequence)).alias(
            "sequence_id"
        ),
        (F.col("offset") + index % per_sequence * F.col("length")).alias("offset"),
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per ``sequence_id``, concatenating their ``ids``.

    ``doc_ids``, ``pieces`` and ``offsets`` list each piece's document, index and offset, in order.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "piece", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate("pieces.ids", F.lit(b""), lambda a, b: F.concat(a, b)).alias(
                "ids"
            ),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.piece").alias("pieces"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
