"""Test SimHash grouping against brute-force pairwise comparison."""

import random

import pytest
import xxhash

from tests.llm.corpora import (
    create_documents_df,
    normalize_rows,
    generate_edge_case_rows,
    read_stored_rows,
)
from tillroll.llm import jobs, simhash
from tillroll.llm.support import components, packets


def fingerprint(text):
    words = text.encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(1, len(words) - 3))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def brute_force_groups(fingerprints, max_distance):
    roots = {}
    for doc_id, value in sorted(fingerprints):
        stack = [value]
        while stack:
            if (current := stack.pop()) not in roots:
                roots[current] = doc_id
                stack += [
                    v
                    for _, v in fingerprints
                    if (v ^ current).bit_count() <= max_distance
                ]
    return sorted((doc_id, value, roots[value]) for doc_id, value in fingerprints)


def collect_unsigned_groups(groups_df):
    return sorted(
        (doc_id, value % 2**64, root) for doc_id, value, root in groups_df.collect()
    )


@pytest.mark.parametrize("distance", [0, 3, 4])
def test_groups_chains_and_dense_clusters_across_passes(spark, monkeypatch, distance):
    monkeypatch.setattr(simhash, "VARIANTS_PER_TASK", 60_000)
    monkeypatch.setattr(simhash, "_TASKS_PER_PASS", 4)
    monkeypatch.setattr(packets, "MAX_FAN_OUT", 3)
    rng = random.Random(10)
    values = [rng.getrandbits(64) for _ in range(30)]
    for _ in range(600):
        flipped_bits = rng.sample(range(64), rng.randrange(7))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    fingerprints = list(zip(rng.sample(range(5000), len(values)), values))
    signed_rows = [
        (doc_id, (value + 2**63) % 2**64 - 2**63) for doc_id, value in fingerprints
    ]
    df = spark.createDataFrame(signed_rows, "doc_id long, fingerprint long")
    assert collect_unsigned_groups(
        simhash.group_fingerprints(df, distance)
    ) == brute_force_groups(fingerprints, distance)


@pytest.mark.parametrize("rows", [generate_edge_case_rows(), []], ids=["odd", "empty"])
def test_grouping_handles_edge_cases(spark, rows):
    fingerprints = [
        (doc_id, fingerprint(text)) for doc_id, text in normalize_rows(rows)
    ]
    assert collect_unsigned_groups(
        simhash.near_duplicate_groups(create_documents_df(spark, rows))
    ) == brute_force_groups(fingerprints, 4)


def test_job_on_generated_documents(spark, generated_small):
    rows = read_stored_rows(generated_small, "documents", "doc_id", "text")
    expected = brute_force_groups(
        [(doc_id, fingerprint(text)) for doc_id, text in rows], 4
    )
    actual = sorted(jobs.near_duplicates(spark, generated_small).collect())
    assert actual == [
        (doc_id, f"{value:016x}", root) for doc_id, value, root in expected
    ]


def test_connected_components_of_long_paths_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 10)
    rng = random.Random(11)
    nodes = rng.sample(range(-200, 200), 240)
    paths = [nodes[:200], nodes[200:]]
    edges = [edge for path in paths for edge in zip(path, path[1:])] + [(999, 999)]
    rng.shuffle(edges)
    components_df = components.connected_components(
        spark.createDataFrame(edges, "a long, b long")
    )
    expected = [
        (node, min(path)) for path in paths for node in path if node != min(path)
    ]
    assert sorted(components_df.collect()) == sorted(expected)
