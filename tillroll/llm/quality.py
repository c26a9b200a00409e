"""Selecting high-quality documents by importance resampling (Xie et al., 2023).

Two bag-of-hashed-n-grams models are fitted, one to text labelled as good and one to the whole raw
corpus. A document's likelihood ratio is its importance weight. Documents are sampled by weight
without replacement by adding Gumbel noise to the log weights and taking the top ``k``.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.support.arrays import mix, span_hashes
from tillroll.llm.support.prefix_sums import with_prefix_sum
from tillroll.llm.support.scratch import store
from tillroll.llm.support.tasks import Batches, map_batches
from tillroll.llm.support.texts import Words, chunk_batches, encode_texts

BUCKETS = 1 << 16
# Log weights are normalized to this many n-grams per document. Otherwise document length would
# dominate quality.
PASSAGE_NGRAMS = 384

_SUFFIX_BYTES = 2
# Additive smoothing per bucket in both models. Limits the effect of n-grams a small sample missed.
_PRIOR_COUNT = 4
# Hold out one in this many good documents, as the target model is biased towards its training data.
_HOLD_OUT_EVERY = 4


def resample_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    max_labels: int = 100_000,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> DataFrame:
    """Return ``doc_id``, ``log_weight``, ``draw`` (one-based rank) and ``keep`` for every document.

    ``labels`` marks some ids as good (1) or bad (0). Null labels are ignored, and conflicting
    labels resolve to bad. At most ``max_labels`` labels, sampled by hash, are used for fitting.
    The raw model and the weights cover all documents.

    The top ``k`` draws are kept. By default ``k`` is the estimated number of good documents: those
    above the weight threshold that best separates held-out good and bad ones. If either class is
    missing, all documents qualify. A text without words has a null ``log_weight`` and is never
    kept. Duplicate rows are separate documents with the same noise, and ties go to the smaller id.
    """
    texts = encode_texts(docs, id_column, text_column)
    sampled_labels = F.broadcast(
        _sample_labels(labels, id_column, label_column, max_labels)
    )
    log_ratios = _fit_log_ratios(
        texts.join(sampled_labels, "doc_id", "left").fillna(False, "is_target")
    )
    weight_fn = partial(_compute_log_weights, log_ratios)
    weights = store(
        "weights", map_batches(texts, weight_fn, "doc_id long, log_weight double")
    )
    if k is None:
        held_out = (
            weights.dropna()
            .join(sampled_labels, "doc_id")
            .filter(~F.col("is_target"))
            .groupBy("doc_id", "good")
            .agg(F.max("log_weight").alias("log_weight"))
            .toArrow()
        )
        threshold = _find_best_threshold(
            held_out["log_weight"].to_numpy(), held_out["good"].to_numpy()
        )
        k = weights.filter(F.col("log_weight") > threshold).count()

    keyed = weights.withColumn(
        "key", F.col("log_weight") + gumbel_noise(F.col("doc_id"), seed)
    )
    ranked = with_prefix_sum(
        keyed, [], [F.desc_nulls_last("key"), "doc_id"], F.lit(1), "ahead"
    )
    keep = (F.col("ahead") < k) & F.col("log_weight").isNotNull()
    rank = F.col("ahead") + 1
    return ranked.select("doc_id", "log_weight", rank.alias("draw"), keep.alias("keep"))


def gumbel_noise(row_id: Column, seed: int) -> Column:
    """Return standard Gumbel noise that is deterministic per row across runs and retries."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(row_id, F.lit(seed)), 12) + 0.5
    ) / 2.0**52
    return -F.log(-F.log(uniform))


def _sample_labels(
    labels: DataFrame, id_column: str, label_column: str, max_labels: int
) -> DataFrame:
    doc_labels = labels.select(
        F.col(id_column).cast("long").alias("doc_id"),
        (F.col(label_column).cast("int") > 0).alias("good"),
    )
    doc_labels = doc_labels.dropna().groupBy("doc_id").agg(F.min("good").alias("good"))
    id_hash = F.xxhash64("doc_id")
    is_target = F.col("good") & (id_hash % _HOLD_OUT_EVERY != 0)
    return store(
        "labels",
        doc_labels.orderBy(id_hash)
        .limit(max_labels)
        .withColumn("is_target", is_target),
    )


def _hash_ngrams(chunk: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and hash buckets for unigrams, word suffixes and bigrams."""
    words = Words(chunk["text"].to_pylist())
    rows, word_indices = words.windows(1)
    starts, ends = words.spans(word_indices, 1)
    unigrams = span_hashes(words.data, starts, ends)
    suffixes = mix(
        span_hashes(words.data, np.maximum(starts, ends - _SUFFIX_BYTES), ends)
    )
    bigram_rows, bigram_starts = words.windows(2)
    left = unigrams[bigram_starts]
    right = unigrams[bigram_starts + 1]
    # All bigrams of a repeated word map to a single feature, however rare the word.
    bigrams = np.where(left == right, 0, mix(left) + right)
    for row_indices, hashes in (
        (rows, unigrams),
        (rows, suffixes),
        (bigram_rows, bigrams),
    ):
        yield row_indices, (hashes % BUCKETS).astype(np.intp)


def _count_ngrams(batches: Batches) -> Batches:
    raw, target = np.zeros((2, BUCKETS), np.int64)
    for chunk in chunk_batches(batches):
        is_target = chunk["is_target"].to_numpy(zero_copy_only=False)
        for rows, buckets in _hash_ngrams(chunk):
            raw += np.bincount(buckets, minlength=BUCKETS)
            target += np.bincount(buckets[is_target[rows]], minlength=BUCKETS)
    if raw.any():
        yield pa.record_batch(
            {"bucket": np.arange(BUCKETS), "raw": raw, "target": target}
        )


def _fit_log_ratios(texts: DataFrame) -> np.ndarray:
    """Return the log ratio of target to raw model probability for each bucket."""
    partial_counts = map_batches(
        texts, _count_ngrams, "bucket long, raw long, target long"
    )
    counts = (
        partial_counts.groupBy("bucket").agg(F.sum("raw"), F.sum("target")).toArrow()
    )
    buckets, raw_counts, target_counts = (
        column.to_numpy() for column in counts.columns
    )
    raw, target = np.full((2, BUCKETS), _PRIOR_COUNT, float)
    target[buckets] += target_counts
    raw[buckets] += raw_counts * (target_counts.sum() / max(1, raw_counts.sum()))
    return np.log(target / raw)


def _compute_log_weights(log_ratios: np.ndarray, batches: Batches) -> Batches:
    for chunk in chunk_batches(batches):
        totals, counts = np.zeros((2, len(chunk)))
        for rows, buckets in _hash_ngrams(chunk):
            totals += np.bincount(rows, log_ratios[buckets], len(chunk))
            counts += np.bincount(rows, minlength=len(chunk))
        weights = pa.array(
            PASSAGE_NGRAMS * totals / np.maximum(counts, 1), mask=counts == 0
        )
        yield pa.record_batch({"doc_id": chunk["doc_id"], "log_weight": weights})


def _find_best_threshold(weights: np.ndarray, is_good: np.ndarray) -> float:
    """Return the weight threshold that misclassifies the fewest documents."""
    unique_weights, inverse = np.unique(weights, return_inverse=True)
    gains = np.cumsum(np.bincount(inverse, np.where(is_good, -1, 1)))[:-1]
    if not is_good.any() or gains.max(initial=0) <= 0:
        return -np.inf
    best_index = gains.argmax()
    return float(unique_weights[best_index : best_index + 2].mean())
