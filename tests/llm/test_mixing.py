"""Test that targets respect the weights and copy limit, and that systematic sampling meets them."""

import math
import random
from collections import defaultdict

import pytest

from tests.llm.corpora import (
    create_documents_df,
    normalize_rows,
    generate_edge_case_rows,
)
from tillroll.llm import jobs
from tillroll.llm.mixing import plan_mix


def validate_and_get_targets(plan):
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    for rows in by_source.values():
        size = sum(row.size for row in rows)
        target = rows[0].target
        rate = target / size if size else 0
        assert {row.source_size for row in rows} == {size}
        assert {row.copies for row in rows} <= {math.floor(rate), math.ceil(rate)}
        assert all(row.taken == row.copies * row.size for row in rows)
        assert abs(sum(row.taken for row in rows) - target) <= max(
            row.size for row in rows
        )
    return {source: rows[0].target for source, rows in by_source.items()}


def create_corpus(spark, source_sizes):
    sources = [
        source for source, size in source_sizes.items() for _ in range(size // 10)
    ]
    return create_documents_df(
        spark, [(n, "word " * 10, source) for n, source in enumerate(sources)]
    )


def test_redistributes_excess_from_capped_sources(spark):
    # 3,000 words split by weights 3, 1, 2, 3: "Z" hits its cap first, then the null source.
    docs = create_corpus(spark, {"é": 700, None: 600, "a": 600, "Z": 100})
    targets = validate_and_get_targets(plan_mix(docs, [3, 1, 2], 1.5).collect())
    assert targets == pytest.approx(
        {"Z": 200, "a": 1600 / 3, "é": 3200 / 3, None: 1200}
    )


def test_named_weights_with_unreachable_budget(spark):
    docs = create_corpus(spark, {"a": 100, "b": 200, None: 300})
    plan = plan_mix(docs, {"a": 0.1, None: 0.2, "absent": 5}, budget=9, max_copies=3)
    assert validate_and_get_targets(plan.collect()) == {"a": 300, "b": 0, None: 900}


def test_skewed_source_mix_is_independent_of_partitioning(spark):
    rng = random.Random(8)
    sources = ["hot" if n % 2 else f"s{n % 14}" for n in range(3000)]
    rows = [(n, "w " * rng.randrange(50), source) for n, source in enumerate(sources)]
    docs = create_documents_df(spark, rows)
    plan = set(plan_mix(docs, [3, 1, 2], 1.5).collect())
    assert sum(validate_and_get_targets(plan).values()) == pytest.approx(
        1.5 * sum(r.size for r in plan)
    )
    assert set(plan_mix(docs.repartition(11), [3, 1, 2], 1.5).collect()) == plan
    assert set(plan_mix(docs, [3, 1, 2], 1.5, seed=1).collect()) != plan


@pytest.mark.parametrize(
    "rows", [generate_edge_case_rows(), [(1, None)], []], ids=["odd", "null", "empty"]
)
def test_edge_case_tables(spark, rows):
    rows_with_source = [(doc_id, text, text and text[:1]) for doc_id, text in rows]
    plan = plan_mix(
        create_documents_df(spark, rows_with_source), [3, 1, 2], 1.5
    ).collect()
    validate_and_get_targets(plan)
    sizes = sorted(
        (doc_id, len(text.encode().split())) for doc_id, text in normalize_rows(rows)
    )
    assert sorted((row.doc_id, row.size) for row in plan) == sizes


def test_job_on_generated_documents(spark, generated):
    plan = jobs.source_mix(spark, generated).collect()
    assert sum(validate_and_get_targets(plan).values()) == pytest.approx(
        1.5 * sum(r.size for r in plan)
    )
    assert max(row.copies for row in plan) == 2
