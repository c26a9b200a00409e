"""Mix sources to match target weights using systematic sampling."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.support.prefix_sums import with_prefix_sum
from tillroll.llm.support.scratch import store
from tillroll.llm.support.texts import WORD, text_or_empty
from tillroll.operators.skew import skew_join

Weights = Mapping[str | None, float] | Sequence[float]

# Expected copy counts are stored as fixed-point integers so that their sums are exact.
_FIXED_POINT_SCALE = 1 << 24


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    A total of ``budget`` times the corpus word count is allocated to sources by ``weights``. Pass
    either a mapping by source name, where missing sources get zero weight, or a sequence that is
    cycled over the sources in code point order, nulls last. Each target is capped at ``max_copies``
    times the source's size, and the excess is redistributed to the other sources.

    Within each source, expected copy counts are accumulated in order of document size, starting
    from a random offset. A document gets one copy per integer boundary that its interval crosses.
    Its copy count is therefore the expected value rounded up or down, and each source deviates from
    its target by less than its longest document. The result depends only on the rows and ``seed``.

    Returns ``doc_id, source, size, source_size, target, copies, taken``, with sizes in words. Null
    is treated as a regular source. A source with no words has target 0 and is not sampled. Ties in
    size are broken by a hash of the id, and duplicate rows count as separate documents.
    """
    weight_values = weights.values() if isinstance(weights, Mapping) else weights
    if not weights or min(budget, max_copies, *weight_values) < 0:
        raise ValueError(
            "there must be weights, and no weight, budget or limit may be negative"
        )
    sizes_df = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        # Wrap the join key in a struct to make joins null-safe.
        F.struct(F.col(source_column).cast("string").alias("name")).alias("source"),
        F.regexp_count(text_or_empty(text_column), F.lit(WORD))
        .cast("long")
        .alias("size"),
    )
    sizes_df = store("sizes", sizes_df.dropna(subset="doc_id"))
    sources_df = store(
        "sources", sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    targets_df = _with_targets(
        store("weights", _with_weights(sources_df, weights)), budget, max_copies
    )

    sampling_rate = F.zeroifnull(F.try_divide("target", "source_size"))
    expected_df = skew_join(
        sizes_df,
        targets_df.withColumn(
            "expected", F.round(sampling_rate * _FIXED_POINT_SCALE).cast("long")
        ),
        "source",
    )
    sort_keys = ["size", F.xxhash64("doc_id", F.lit(seed)), "doc_id"]
    cumulative_df = with_prefix_sum(
        expected_df, ["source"], sort_keys, "expected", "before"
    )
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(_FIXED_POINT_SCALE))
    copies = F.floor(
        ((F.col("before") + offset) % _FIXED_POINT_SCALE + F.col("expected"))
        / _FIXED_POINT_SCALE
    )
    return cumulative_df.select(
        "doc_id",
        F.col("source.name").alias("source"),
        "size",
        "source_size",
        "target",
        copies.cast("int").alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [((name,), float(weight)) for name, weight in weights.items()]
        weights_df = sources.sparkSession.createDataFrame(
            rows, "source struct<name: string>, weight double"
        )
        return sources.join(weights_df, "source", "left").fillna(0.0, "weight")
    indexed_df = with_prefix_sum(
        sources, [], [F.asc_nulls_last("source.name")], F.lit(1), "place"
    )
    weight_array = F.lit([float(weight) for weight in weights])
    return indexed_df.withColumn(
        "weight", weight_array[F.col("place") % len(weights)]
    ).drop("place")


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Allocate target word counts by weight until the budget is spent or all sources are capped."""
    cap = F.col("source_size") * max_copies
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight.cast("decimal(28,12)"))),
        ).first()
        next_words_per_weight = (
            (budget * total_words - capped_words) / float(uncapped_weight)
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            target = F.least(cap, weight * words_per_weight)
            return sources.select("source", "source_size", target.alias("target"))
        words_per_weight = next_words_per_weight
