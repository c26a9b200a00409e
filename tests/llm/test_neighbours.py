"""Test that the pivot index returns exactly the same results as brute-force search."""

import math

import numpy as np
import pytest

from tests.llm.corpora import read_stored_rows
from tillroll.llm import jobs, neighbours
from tillroll.llm.neighbours import PivotIndex, quantise

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(vectors, queries, k, exclude_own_id=True):
    results = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if not (exclude_own_id and vec_id == query_id)
        )
        results += [
            (query_id, n + 1, i, -score) for n, (score, i) in enumerate(scored[:k])
        ]
    return sorted(results)


def test_job_on_generated_embeddings(spark, generated):
    embeddings = read_stored_rows(generated, "embeddings", "vec_id", "embedding")
    vectors = [
        (vec_id, [math.floor(64 * x) for x in vector]) for vec_id, vector in embeddings
    ]
    expected = brute_force_top_k(
        vectors, [row for row in vectors if row[0] % 20 == 0], 20
    )
    assert sorted(jobs.nearest_vectors(spark, generated).collect()) == expected


@pytest.mark.parametrize(
    "dimensions, max_pivots, shard", [(2, 3, 2048), (3, 1024, 100)]
)
def test_clusters_with_heavily_duplicated_vector(
    spark, monkeypatch, dimensions, max_pivots, shard
):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", shard)
    monkeypatch.setattr(neighbours, "MAX_RINGS", 30)
    rng = np.random.default_rng(6)
    centres = rng.integers(-60, 60, (12, dimensions))
    points = centres[rng.integers(0, 12, 4500)] + rng.integers(
        -9, 9, (4500, dimensions)
    )
    points[::3] = 70
    vectors = list(enumerate(points.tolist()))
    index = PivotIndex(
        spark.createDataFrame(vectors, VECTORS_SCHEMA), max_pivots=max_pivots
    )
    actual = index.top_k(spark.createDataFrame(vectors[::50], VECTORS_SCHEMA), 7)
    assert sorted(actual.collect()) == brute_force_top_k(vectors, vectors[::50], 7)


def test_edge_case_vectors_with_fewer_than_k_neighbours(spark):
    valid_rows = [(-20, [1.0, -2.5]), (1, []), (2, [0.0, 0.0]), (3, [4.0])]
    valid_rows.append((4, [2.0**30 + 1, 1.0, 7.0]))
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [1.0]),
    ]
    raw = spark.createDataFrame(
        valid_rows * 2 + invalid_rows, "vec_id long, score array<double>"
    )
    quantised = raw.select(
        "*", quantise("score", 1).alias("vector"), raw.vec_id.alias("pivot")
    )
    vectors = [
        (vec_id, [math.floor(x) for x in vector]) for vec_id, vector in valid_rows
    ]
    index = PivotIndex(quantised)
    assert sorted(index.top_k(quantised, 20).collect()) == brute_force_top_k(
        vectors, vectors, 20
    )
    with_self = index.top_k(quantised, 2, exclude_own_id=False)
    assert sorted(with_self.collect()) == brute_force_top_k(
        vectors, vectors, 2, exclude_own_id=False
    )


def test_empty_tables(spark):
    empty_df = spark.createDataFrame([], VECTORS_SCHEMA)
    single_row_df = spark.createDataFrame([(1, [1])], VECTORS_SCHEMA)
    assert PivotIndex(empty_df).top_k(single_row_df, 3).collect() == []
    assert PivotIndex(single_row_df).top_k(empty_df, 3).collect() == []
