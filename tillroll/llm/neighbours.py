"""Exact top-k inner product search using a pivot-distance index (Jagadish et al., 2005).

Vectors are lifted with an extra component that gives all indexed vectors the same norm and is zero
for queries. A higher inner product then corresponds to a smaller Euclidean distance. Each vector is
keyed by its nearest pivot and its distance to that pivot. By the triangle inequality, the distance
between a query and a vector is at least the difference between their pivot distances, so the search
expands one annulus at a time until no remaining annulus can contain a better match.

Vectors are integer arrays, so scores and ties are exact. Rows with a null id, vector or component
are dropped. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the
lexicographically smallest vector.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import ColumnOrName
from tillroll.llm.support.arrays import concat_ranges, find_runs
from tillroll.llm.support.packets import pack, make_records, unpack
from tillroll.llm.support.prefix_sums import with_prefix_sum
from tillroll.llm.support.scratch import discard, store
from tillroll.llm.support.tasks import Batches, map_batches, map_groups

SHARD_VECTORS = 2048
ANNULUS_VECTORS = 256
QUERIES_PER_BLOCK = 1024
# The query routing table has at most this many entries, plus one per pivot.
MAX_RINGS = 8192

_KMEANS_ITERATIONS = 5
_NO_SCORE = -(2**63)
# Bounds are relaxed by this fraction of the vector norms to allow for floating-point error.
_TOLERANCE = 1e-6


def quantise(vector: ColumnOrName, scale: float) -> Column:
    """Multiply each component by ``scale`` and round down. Non-finite components become null."""

    def quantise_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < math.inf, F.floor(scaled))

    return F.transform(vector, quantise_component)


@dataclass(frozen=True)
class _LiftedSpace:
    """The lifted vector space of an index, in which every indexed vector has norm ``radius``."""

    dimensions: int
    radius: float

    @property
    def entry(self) -> np.dtype:
        return np.dtype(
            [("id", "i8"), ("distance", "f8"), ("vector", "i8", (self.dimensions,))]
        )

    @property
    def probe(self) -> np.dtype:
        return np.dtype([*self.entry.descr, ("floor", "i8")])

    def matrix(self, vectors: pa.ListArray) -> np.ndarray:
        lengths = vectors.value_lengths().to_numpy()
        matrix = np.zeros(
            (len(vectors), max(self.dimensions, lengths.max(initial=0))), np.int64
        )
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
            vectors.flatten().to_numpy()
        )
        return matrix[:, : self.dimensions]

    def lifted(self, vectors: np.ndarray, as_queries: bool = False) -> np.ndarray:
        extra_component = np.sqrt(
            np.maximum(self.radius**2 - _squared_norms(vectors), 0)
        )
        return np.column_stack(
            [vectors, np.zeros_like(extra_component) if as_queries else extra_component]
        )

    def reach(self, squared_norms: np.ndarray, min_scores: np.ndarray) -> np.ndarray:
        """Return each query's search radius, given its squared norm and minimum score."""
        distances = np.sqrt(
            np.maximum(squared_norms + self.radius**2 - 2.0 * min_scores, 0)
        )
        return np.where(
            min_scores == _NO_SCORE, np.inf, distances + self.slack(squared_norms)
        )

    def slack(self, squared_norms: np.ndarray) -> np.ndarray:
        return _TOLERANCE * (np.sqrt(squared_norms) + self.radius)

    def scores(self, queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Compute exact inner products, using floating point when no precision is lost."""
        score_bound = math.sqrt(_squared_norms(queries).max()) * self.radius
        if score_bound < 2**52:
            return (queries.astype(float) @ vectors.T.astype(float)).astype(np.int64)
        exact_scores = queries.astype(object) @ vectors.T.astype(object)
        return np.clip(exact_scores, _NO_SCORE + 1, 2**63 - 1).astype(np.int64)


class _Ring(NamedTuple):
    """A contiguous range of one pivot's shards, with its minimum and maximum pivot distance."""

    pivot: int
    first_shard: int
    last_shard: int
    inner: float
    outer: float


class PivotIndex:
    """A vector index sorted by pivot and distance, and partitioned into fixed-size shards.

    At most ``max_pivots`` pivots are fitted on at most ``sample_size`` vectors; both settings only
    affect performance. Large clusters are split across shards, even if their vectors are identical.
    """

    def __init__(
        self,
        vectors: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "vector",
        max_pivots: int = 1024,
        sample_size: int = 10_000,
    ):
        valid_df = store(
            "vectors", _select_valid_vectors(vectors, id_column, vector_column)
        )
        squared_norm = F.aggregate(
            "vector", F.lit(0.0), lambda acc, value: acc + F.pow(value, 2)
        )
        stats_df = valid_df.agg(
            F.count("*"), F.max(F.size("vector")), F.max(squared_norm)
        )
        count, dimensions, max_squared_norm = stats_df.first()
        self._space = space = _LiftedSpace(
            dimensions or 1, math.sqrt(max_squared_norm or 0)
        )
        sample = (
            valid_df.orderBy(F.xxhash64("id")).limit(sample_size).toArrow()["vector"]
        )
        points = space.lifted(space.matrix(sample.combine_chunks()))
        pivots = _fit_pivots(points, min(max_pivots, math.ceil(math.sqrt(count) / 4)))

        schema = "id long, vector array<long>, pivot long, distance double"
        keyed_df = store(
            "keys",
            map_batches(valid_df, partial(_assign_pivots, space, pivots), schema),
        )
        ranked_df = with_prefix_sum(
            keyed_df, ["pivot"], ["distance", "id"], F.lit(1), "rank"
        )
        discard(valid_df, keyed_df)
        shards_per_pivot = count // SHARD_VECTORS + 1
        shard_id = F.col("pivot") * shards_per_pivot + F.floor(
            F.col("rank") / SHARD_VECTORS
        )
        schema = "shard long, pivot long, inner double, outer double, entries binary"
        build_shard = partial(_build_sorted_shard, space)
        shards_df = map_groups(
            ranked_df.withColumn("shard", shard_id), "shard", build_shard, schema
        )
        self._shards = store("shards", shards_df)
        self._pivots, self._rings = pivots, _rings(self._shards, shards_per_pivot)

    def top_k(
        self,
        queries: DataFrame,
        k: int,
        id_column: str = "vec_id",
        vector_column: str = "vector",
        exclude_own_id: bool = True,
    ) -> DataFrame:
        """Return up to ``k`` top-scoring matches per query as ``query_id, rank, vec_id, score``.

        Ties are broken by ascending id, and scores are clamped to the 64-bit range. The first pass
        scans one shard of the nearest pivot to get a score threshold for each query. The second
        pass searches only the pivots whose vectors could meet that threshold.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        valid_df = store(
            "queries", _select_valid_vectors(queries, id_column, vector_column)
        )
        search = partial(self._search, k=k, exclude_own_id=exclude_own_id)
        initial_hits_df = search(
            valid_df.withColumn("floor", F.lit(_NO_SCORE)), nearest_only=True
        )
        min_scores_df = initial_hits_df.groupBy(F.col("query_id").alias("id")).agg(
            F.when(F.count("*") == k, F.min("score")).alias("floor")
        )
        min_score = F.coalesce("floor", F.lit(_NO_SCORE))
        candidates_df = search(
            valid_df.join(min_scores_df, "id", "left").withColumn("floor", min_score)
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked_df = candidates_df.withColumn("rank", F.row_number().over(rank_window))
        return ranked_df.filter(F.col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def _search(
        self,
        queries: DataFrame,
        k: int,
        exclude_own_id: bool,
        nearest_only: bool = False,
    ) -> DataFrame:
        route = partial(
            _route_queries, self._space, self._pivots, self._rings, nearest_only
        )
        blocks_df = map_batches(queries, route, "first long, last long, probes binary")
        shard_probes_df = blocks_df.select(
            "probes", F.explode(F.sequence("first", "last")).alias("shard")
        )
        joined_df = shard_probes_df.join(
            self._shards.select("shard", "entries"), "shard"
        )
        scan = partial(_scan_shards, self._space, k, exclude_own_id)
        return map_batches(joined_df, scan, "query_id long, vec_id long, score long")


def _select_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors_df = rows.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).cast("array<long>").alias("vector"),
    )
    is_valid = F.col("id").isNotNull() & F.forall(
        "vector", lambda value: value.isNotNull()
    )
    return (
        vectors_df.filter(is_valid).groupBy("id").agg(F.min("vector").alias("vector"))
    )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=float).sum(axis=1)


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        _squared_norms(points)[:, None]
        + _squared_norms(pivots)
        - 2 * np.einsum("ik,jk", points, pivots)
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _fit_pivots(points: np.ndarray, count: int) -> np.ndarray:
    """Fit pivots with k-means, initialised from the first ``count`` points of a random sample."""
    pivots = points[:count].copy()
    for _ in range(_KMEANS_ITERATIONS if len(pivots) else 0):
        nearest_pivots = _pairwise_distances(points, pivots).argmin(axis=1)
        for pivot in np.unique(nearest_pivots):
            pivots[pivot] = points[nearest_pivots == pivot].mean(axis=0)
    return pivots


def _split_into_blocks(batches: Batches) -> Batches:
    for batch in batches:
        for offset in range(0, len(batch), QUERIES_PER_BLOCK):
            yield batch.slice(offset, QUERIES_PER_BLOCK)


def _assign_pivots(
    space: _LiftedSpace, pivots: np.ndarray, batches: Batches
) -> Batches:
    for block in _split_into_blocks(batches):
        distances = _pairwise_distances(
            space.lifted(space.matrix(block["vector"])), pivots
        )
        keyed_block = block.append_column("pivot", pa.array(distances.argmin(axis=1)))
        yield keyed_block.append_column("distance", pa.array(distances.min(axis=1)))


def _build_sorted_shard(space: _LiftedSpace, shard: int, rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("distance")
    entries = make_records(
        space.entry,
        id=rows["id"].to_numpy(),
        distance=rows["distance"].to_numpy(),
        vector=space.matrix(rows["vector"].combine_chunks()),
    )
    inner, outer = entries["distance"][[0, -1]]
    metadata = {
        "shard": shard,
        "pivot": rows["pivot"][0].as_py(),
        "inner": inner,
        "outer": outer,
    }
    return pa.Table.from_pylist([metadata | {"entries": pack(entries)}])


def _distance_lower_bounds(
    distances: np.ndarray, inner: np.ndarray, outer: np.ndarray
) -> np.ndarray:
    """Return lower bounds on point-to-annulus distances using the triangle inequality."""
    return np.maximum(np.maximum(inner - distances, distances - outer), 0)


def _rings(shards: DataFrame, shards_per_pivot: int) -> list[_Ring]:
    """Build the query routing table, grouping adjacent shards into rings to limit its size."""
    shards_per_ring = max(1, math.ceil(shards.count() / MAX_RINGS))
    ring_groups = shards.groupBy(
        "pivot",
        F.floor(F.col("shard") % shards_per_pivot / shards_per_ring).alias("ring"),
    )
    bounds_df = ring_groups.agg(
        F.min("shard"), F.max("shard"), F.min("inner"), F.max("outer")
    )
    return sorted(_Ring(*row) for row in bounds_df.drop("ring").collect())


def _route_queries(
    space: _LiftedSpace,
    pivots: np.ndarray,
    rings: list[_Ring],
    nearest_only: bool,
    batches: Batches,
) -> Batches:
    """Yield query blocks, each with the inclusive range of shards to scan."""
    active_pivots = np.unique([ring.pivot for ring in rings])
    for block in _split_into_blocks(batches) if rings else ():
        ids = block["id"].to_numpy()
        min_scores = block["floor"].to_numpy()
        probes = make_records(
            space.probe, id=ids, floor=min_scores, vector=space.matrix(block["vector"])
        )
        distances = _pairwise_distances(
            space.lifted(probes["vector"], as_queries=True), pivots
        )
        nearest_pivots = active_pivots[distances[:, active_pivots].argmin(axis=1)]
        nearest_distances = distances[np.arange(len(ids)), nearest_pivots]
        search_radii = space.reach(_squared_norms(probes["vector"]), min_scores)
        for ring, next_ring in zip_longest(rings, rings[1:]):
            probes["distance"] = pivot_distances = distances[:, ring.pivot]
            if nearest_only:
                is_outermost = next_ring is None or next_ring.pivot != ring.pivot
                query_mask = (nearest_pivots == ring.pivot) & (
                    is_outermost | (pivot_distances <= ring.outer)
                )
                nearest_pivots[query_mask] = -1
            else:
                # Second lower bound: no vector is closer to the query's pivot than to its own.
                query_mask = (
                    np.maximum(
                        _distance_lower_bounds(pivot_distances, ring.inner, ring.outer),
                        (pivot_distances - nearest_distances) / 2,
                    )
                    <= search_radii
                )
            if query_mask.any():
                last_shard = ring.first_shard if nearest_only else ring.last_shard
                route = {
                    "first": ring.first_shard,
                    "last": last_shard,
                    "probes": pack(probes[query_mask]),
                }
                yield pa.RecordBatch.from_pylist([route])


def _scan_shards(
    space: _LiftedSpace, k: int, exclude_own_id: bool, batches: Batches
) -> Batches:
    """Yield the top ``k`` matches per query and shard that meet the query's minimum score."""
    for batch in batches:
        for packed_probes, packed_entries in zip(batch["probes"], batch["entries"]):
            probes = unpack(packed_probes.as_py(), space.probe)
            entries = unpack(packed_entries.as_py(), space.entry)
            hits = [
                np.empty((3, 0), np.int64),
                *_search_annuli(space, k, exclude_own_id, probes, entries),
            ]
            query_ids, vec_ids, scores = hits = np.concatenate(hits, axis=1)
            order = np.lexsort([vec_ids, -scores, query_ids])
            starts, lengths = find_runs(query_ids[order])
            top_hits = hits[:, order[concat_ranges(starts, np.minimum(lengths, k))]]
            yield pa.record_batch(list(top_hits), ["query_id", "vec_id", "score"])


def _search_annuli(
    space: _LiftedSpace,
    k: int,
    exclude_own_id: bool,
    probes: np.ndarray,
    entries: np.ndarray,
) -> Iterator[np.ndarray]:
    """Scan a shard's annuli nearest first, until the next is outside each query's search radius."""
    annuli = np.split(entries, range(ANNULUS_VECTORS, len(entries), ANNULUS_VECTORS))
    inner, outer = np.array([annulus["distance"][[0, -1]] for annulus in annuli]).T
    lower_bounds = _distance_lower_bounds(probes["distance"][:, None], inner, outer)
    squared_norms = _squared_norms(probes["vector"])
    top_scores = np.repeat(probes["floor"][:, None], min(k, len(entries)), axis=1)
    for annulus_indices in np.argsort(lower_bounds, axis=1).T:
        is_active = lower_bounds[
            np.arange(len(probes)), annulus_indices
        ] <= space.reach(squared_norms, top_scores[:, 0])
        if not is_active.any():
            return
        for index in np.unique(annulus_indices[is_active]):
            query_indices, annulus = (
                np.flatnonzero(is_active & (annulus_indices == index)),
                annuli[index],
            )
            scores = space.scores(probes["vector"][query_indices], annulus["vector"])
            if exclude_own_id:
                scores[probes["id"][query_indices, None] == annulus["id"]] = _NO_SCORE
            merged_scores = np.partition(
                np.hstack([scores, top_scores[query_indices]]), len(annulus), axis=1
            )
            top_scores[query_indices] = merged_scores[:, len(annulus) :]
            hit_rows, hit_cols = np.nonzero(
                scores >= np.maximum(top_scores[query_indices, :1], _NO_SCORE + 1)
            )
            yield np.stack(
                [
                    probes["id"][query_indices[hit_rows]],
                    annulus["id"][hit_cols],
                    scores[hit_rows, hit_cols],
                ]
            )
