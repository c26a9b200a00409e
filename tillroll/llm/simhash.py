"""Near-duplicate detection with SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints are within Hamming distance ``d`` exactly when flipping about half that many bits
in each can make them equal. Each distinct fingerprint therefore emits all its variants within half
the radius. The variants are shuffled, and fingerprints that collide on a variant are linked.
"""

import math
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.support import components, packets
from tillroll.llm.support.arrays import (
    offsets_from_sizes,
    mix,
    concat_ranges,
    find_runs,
)
from tillroll.llm.support.scratch import store
from tillroll.llm.support.tasks import Batches, group_count, map_batches, map_groups
from tillroll.llm.support.texts import Words, chunk_batches, encode_texts
from tillroll.operators.skew import skew_join

HASH_SEED = 42
VARIANTS_PER_TASK = 1 << 21
# Variants take far more space than the fingerprints, so they are shuffled in up to this many
# passes to reduce peak disk usage. Must be a power of two.
MAX_PASSES = 8

_TASKS_PER_PASS = 16
_VARIANT_DTYPE = np.dtype([("value", "u8"), ("flips", "u2")])


def simhash_fingerprints(
    docs: DataFrame,
    shingle_words: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each ``doc_id`` with its 64-bit SimHash in the long column ``fingerprint``.

    ASCII letters are lowercased and each shingle, including duplicates, is hashed with XXH64. A bit
    is 1 if it is set in more than half of the hashes, so a tie gives 0. A text shorter than a
    shingle is treated as a single shingle, and a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprint_fn = partial(_compute_fingerprints, shingle_words)
    texts_df = encode_texts(docs, id_column, text_column)
    return map_batches(texts_df, fingerprint_fn, "doc_id long, fingerprint long")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicates.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. Each
    connected component is identified by its smallest document id. Texts with no words are linked
    by the same rule.
    """
    fingerprints_df = simhash_fingerprints(docs, shingle_words, id_column, text_column)
    return group_fingerprints(store("fingerprints", fingerprints_df), max_distance)


def group_fingerprints(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Add ``component_id`` to a materialized table of ``doc_id`` and ``fingerprint``."""
    if not 0 <= max_distance <= 6:
        raise ValueError("max_distance must be between 0 and 6")
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first")
    )
    distinct_df = store("distinct-fingerprints", distinct_df)
    edges_df = store(
        "links",
        _build_edges(distinct_df.select("fingerprint"), max_distance).distinct(),
    )
    for endpoint in ("node", "root"):
        edges_df = skew_join(
            edges_df, distinct_df.toDF(endpoint, f"{endpoint}_id"), endpoint
        )
    roots_df = components.connected_components(edges_df.select("node_id", "root_id"))
    components_df = distinct_df.join(
        roots_df.toDF("first", "root"), "first", "left"
    ).select("fingerprint", F.coalesce("root", "first").alias("component_id"))
    labeled_df = skew_join(fingerprints_df, components_df, "fingerprint")
    return labeled_df.select("doc_id", "fingerprint", "component_id")


def _compute_fingerprints(shingle_words: int, batches: Batches) -> Batches:
    for chunk in chunk_batches(batches):
        words = Words(map(bytes.lower, chunk["text"].to_pylist()))
        shingle_sizes = np.minimum(words.counts, shingle_words)
        shingle_counts = np.where(
            shingle_sizes > 0, words.counts - shingle_sizes + 1, 0
        )
        shingles = words.phrases(
            concat_ranges(words.bounds[:-1], shingle_counts),
            np.repeat(shingle_sizes, shingle_counts),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        nonempty_rows = np.flatnonzero(shingle_counts)
        offsets = offsets_from_sizes(shingle_counts)[nonempty_rows]
        fingerprints = np.zeros(len(chunk), np.uint64)
        for bit in np.arange(64, dtype=np.uint64):
            bit_counts = np.add.reduceat((hashes >> bit) & np.uint64(1), offsets)
            fingerprints[
                nonempty_rows[2 * bit_counts > shingle_counts[nonempty_rows]]
            ] |= (np.uint64(1) << bit)
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "fingerprint": fingerprints.view("i8")}
        )


def _build_edges(distinct_df: DataFrame, max_distance: int) -> DataFrame:
    """Build edges that give the same components as linking all pairs within ``max_distance``."""
    flips = np.array(
        [
            sum(1 << bit for bit in bits)
            for num_bits in range(math.ceil(max_distance / 2) + 1)
            for bits in combinations(range(64), num_bits)
        ],
        np.uint64,
    )
    num_tasks = group_count(
        distinct_df.sparkSession, distinct_df.count() * len(flips), VARIANTS_PER_TASK
    )
    num_passes = min(
        MAX_PASSES, 1 << int(math.log2(max(1, num_tasks / _TASKS_PER_PASS)))
    )
    route = packets.Route(_VARIANT_DTYPE, math.ceil(num_tasks / num_passes))
    partitioned_df = distinct_df.repartition(route.addresses, "fingerprint")

    def build_pass(number: int) -> DataFrame:
        emit_fn = partial(_emit_variants, flips, route, number, num_passes)
        variants_df = route.deliver(
            map_batches(partitioned_df, emit_fn, packets.SCHEMA)
        )
        link_fn = partial(_link_collisions, flips, max_distance)
        return map_groups(variants_df, "address", link_fn, components.SCHEMA)

    return store("collisions", *map(build_pass, range(num_passes)))


def _assign_passes(values: np.ndarray, passes: int) -> np.ndarray:
    """Assign each value to a pass by XOR folding.

    This makes a variant's pass the XOR of the passes of its fingerprint and its flip mask.
    """
    for shift in (32, 16, 8, 4):
        values = values ^ (values >> np.uint64(shift))
    return values % np.uint64(passes)


def _emit_variants(
    flips: np.ndarray, route: packets.Route, number: int, passes: int, batches: Batches
) -> Batches:
    flips_by_pass = [
        np.flatnonzero(_assign_passes(flips, passes) == number ^ pass_index)
        for pass_index in range(passes)
    ]
    chunk_size = math.ceil(VARIANTS_PER_TASK * passes / len(flips) / 2)
    for batch in batches:
        for offset in range(0, len(batch), chunk_size):
            fingerprints = (
                batch["fingerprint"].slice(offset, chunk_size).to_numpy().view("u8")
            )
            fingerprint_passes = _assign_passes(fingerprints, passes).tolist()
            flip_indices = np.concatenate(
                [flips_by_pass[pass_index] for pass_index in fingerprint_passes]
            )
            values = (
                np.repeat(
                    fingerprints,
                    [
                        len(flips_by_pass[pass_index])
                        for pass_index in fingerprint_passes
                    ],
                )
                ^ flips[flip_indices]
            )
            variants = packets.make_records(
                _VARIANT_DTYPE, value=values, flips=flip_indices
            )
            buckets = mix(values) % np.uint64(route.addresses)
            yield from route.send(
                variants, buckets, TaskContext.get().partitionId()
            ).to_batches()


def _link_collisions(
    flips: np.ndarray, max_distance: int, _: int, group: pa.Table
) -> pa.Table:
    """Link fingerprints that share a variant to the one nearest that variant, instead of pairwise.

    This preserves connectivity: if two fingerprints are within ``max_distance`` via the variant,
    both are also within ``max_distance`` of the nearest one.
    """
    variants = packets.receive(group, _VARIANT_DTYPE)
    order = np.argsort(variants["value"])
    starts, lengths = find_runs(variants["value"][order])
    collisions = variants.take(
        order[concat_ranges(starts[lengths > 1], lengths[lengths > 1])]
    )
    collisions = collisions.take(np.lexsort([collisions["flips"], collisions["value"]]))
    fingerprints = collisions["value"] ^ flips[collisions["flips"]]
    starts, lengths = find_runs(collisions["value"])
    nearest = np.repeat(fingerprints[starts], lengths)
    is_match = np.bitwise_count(fingerprints ^ nearest) <= max_distance
    return components.star_edges(
        fingerprints[is_match].view("i8"), nearest[is_match].view("i8")
    )
