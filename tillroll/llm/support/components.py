"""Distributed connected components for large graphs."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.support.scratch import discard, store
from tillroll.llm.support.tasks import Batches, map_batches
from tillroll.operators.skew import skew_join

SCHEMA = "node long, root long"
EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must have two long columns. Each iteration contracts edges within each task, then
    applies the large-star and small-star steps of Kiveris et al. (2014), until only stars remain.
    """
    edges = store("edges", edges.toDF("node", "root"))
    while True:
        num_tasks = max(1, math.ceil(edges.count() / EDGES_PER_TASK))
        forest = store(
            "forest",
            map_batches(edges.coalesce(num_tasks), _contract_edges, SCHEMA).distinct(),
        )
        discard(edges)
        if _is_star_forest(forest):
            return forest
        large_star_edges = store("edges", _large_star(forest))
        edges = store("edges", _small_star(large_star_edges))
        discard(forest, large_star_edges)


def star_edges(endpoints: np.ndarray, other: np.ndarray) -> pa.Table:
    """Reduce an edge list to a star forest rooted at the smallest node of each component."""
    nodes, node_indices = np.unique(
        np.concatenate([endpoints, other]), return_inverse=True
    )
    left, right = np.split(node_indices, 2)
    roots = np.arange(len(nodes))
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    is_leaf = roots != np.arange(len(nodes))
    return pa.table({"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]})


def _contract_edges(batches: Batches) -> Batches:
    while buffered := _take_batches(batches, EDGES_PER_TASK):
        edges = pa.Table.from_batches(buffered)
        yield from star_edges(
            edges["node"].to_numpy(), edges["root"].to_numpy()
        ).to_batches()


def _take_batches(batches: Batches, rows: int) -> list[pa.RecordBatch]:
    buffered = []
    for batch in batches:
        buffered.append(batch)
        rows -= len(batch)
        if rows <= 0:
            break
    return buffered


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "root")).alias("side", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.min("side").alias("side"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("edges") > 1)).count() == 0


def _smallest_neighbours(edges: DataFrame, key: str) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root")).toDF(key, "smallest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's smallest neighbour, if smaller."""
    joined = skew_join(edges, _smallest_neighbours(edges, "root"), "root", "left")
    return joined.select(
        "node", F.coalesce("smallest", "root").alias("root")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = skew_join(edges, _smallest_neighbours(edges, "node"), "node")
    child = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(
        child.alias("node"), F.col("smallest").alias("root")
    ).distinct()
