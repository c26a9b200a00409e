"""Test byte- and word-level substring deduplication against a brute-force reference."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from tests.llm.corpora import (
    create_documents_df,
    normalize_rows,
    generate_edge_case_rows,
    generate_text,
    read_stored_rows,
)
from tillroll.llm import jobs
from tillroll.llm.repeats import (
    countmin,
    difference_cover,
    passages,
    range_sort,
    remove_repeated_passages,
    remove_repeated_strings,
    strings,
)
from tillroll.llm.support import packets, texts
from tillroll.llm.support.scratch import store


def brute_force_dedup(rows, tokenize, size):
    """Yield each document's ID, token count, removed spans and retained tokens."""
    rows = [(doc_id, tokenize(text.encode())) for doc_id, text in normalize_rows(rows)]
    first_doc_by_window = {}
    for doc_id, tokens in sorted(rows):
        for start in range(len(tokens) - size + 1):
            first_doc_by_window.setdefault(tokens[start : start + size], doc_id)
    for doc_id, tokens in rows:
        mask = [False] * len(tokens)
        for start in range(len(tokens) - size + 1):
            if first_doc_by_window[tokens[start : start + size]] < doc_id:
                mask[start : start + size] = [True] * size
        runs = [
            list(run)
            for removed, run in groupby(range(len(tokens)), mask.__getitem__)
            if removed
        ]
        retained = [token for token, removed in zip(tokens, mask) if not removed]
        yield doc_id, len(tokens), tuple(
            (run[0], run[-1] + 1) for run in runs
        ), retained


def expected_byte_dedup(rows, size):
    return Counter(
        (*fields, bytes(retained))
        for *fields, retained in brute_force_dedup(rows, bytes, size)
    )


def expected_word_dedup(rows, size):
    results = brute_force_dedup(rows, lambda text: tuple(text.split()), size)
    return Counter(
        (*fields, b" ".join(retained).decode()) for *fields, retained in results
    )


def collect_results(df):
    return Counter(
        (i, n, tuple(map(tuple, spans)), retained)
        for i, n, spans, retained in df.collect()
    )


def generate_overlapping_rows():
    """Generate documents sharing random substrings just below and above the length thresholds."""
    rng = random.Random(2)
    base_text = generate_text(rng, 600)
    rows = []
    for doc_id in rng.sample(range(1000), 80):
        starts = [rng.randrange(len(base_text)) for _ in range(3)]
        substrings = [
            base_text[start : start + rng.choice([38, 42, 46, 90, 330, 600])]
            for start in starts
        ]
        rows.append((doc_id, generate_text(rng, 3).join(substrings)))
    return rows + [
        (2000 + n, "".join(rng.choices("ab", [30, 1], k=400))) for n in range(10)
    ]


@pytest.fixture
def finely_divided(monkeypatch):
    monkeypatch.setattr(texts, "PART_BYTES", 4000)
    monkeypatch.setattr(countmin, "ENTRIES_PER_TILE", 500)
    monkeypatch.setattr(passages, "WINDOWS_PER_GROUP", 200)
    monkeypatch.setattr(strings, "BLOCK_BYTES", 4000)
    monkeypatch.setattr(range_sort, "SUFFIXES_PER_RANGE", 400)
    monkeypatch.setattr(range_sort, "MAX_PASSES", 2)
    monkeypatch.setattr(range_sort, "RANGES_PER_PASS", 8)


@pytest.mark.parametrize("size", [3, 11, 50])
def test_string_dedup_across_many_blocks_and_passes(spark, finely_divided, size):
    rows = generate_overlapping_rows()
    assert collect_results(
        remove_repeated_strings(create_documents_df(spark, rows), size)
    ) == expected_byte_dedup(rows, size)


@pytest.mark.parametrize("size", [1, 7, 50])
def test_passage_dedup_across_many_partitions(spark, finely_divided, size):
    rows = generate_overlapping_rows()
    assert collect_results(
        remove_repeated_passages(create_documents_df(spark, rows), size)
    ) == expected_word_dedup(rows, size)


@pytest.mark.parametrize(
    "rows", [generate_edge_case_rows(), [(1, None)], []], ids=["odd", "null", "empty"]
)
def test_dedup_handles_edge_cases(spark, rows):
    assert collect_results(
        remove_repeated_strings(create_documents_df(spark, rows))
    ) == expected_byte_dedup(rows, 50)
    assert collect_results(
        remove_repeated_passages(create_documents_df(spark, rows))
    ) == expected_word_dedup(rows, 50)


def test_limited_fan_out_does_not_affect_results(spark, finely_divided, monkeypatch):
    monkeypatch.setattr(packets, "MAX_FAN_OUT", 4)
    monkeypatch.setattr(range_sort, "MAX_PASSES", 1)
    rows = generate_overlapping_rows()
    assert collect_results(
        remove_repeated_passages(create_documents_df(spark, rows), 7)
    ) == expected_word_dedup(rows, 7)
    assert collect_results(
        remove_repeated_strings(create_documents_df(spark, rows), 11)
    ) == expected_byte_dedup(rows, 11)


def test_saturated_count_min_sketch_does_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(countmin, "CELLS_PER_KEY", 0.01)
    rows = generate_overlapping_rows()
    assert collect_results(
        remove_repeated_passages(create_documents_df(spark, rows))
    ) == expected_word_dedup(rows, 50)


def test_suffix_ranks_match_prefix_order(spark, finely_divided):
    rng, depth = random.Random(3), 23
    blocks = [
        bytes(rng.choices(b"\x00a\xff", [2, 20, 1], k=n)) for n in (900, 901, 902, 23)
    ]
    rows = [
        (
            n,
            text,
            np.packbits(np.arange(len(text)) <= len(text) - depth).tobytes(),
            None,
            None,
        )
        for n, text in enumerate(blocks)
    ]
    blocks_df = store("blocks", spark.createDataFrame(rows, difference_cover.SCHEMA))
    level = difference_cover.RecursionLevel(1, depth, 2700, 2700)
    ranking = difference_cover.sort_suffixes(blocks_df, level, range_sort.rank_prefixes)
    ranked = [
        (int(rank), blocks[packet.address][position : position + depth])
        for packet in ranking.replies.collect()
        for position, rank in packets.unpack(
            packet.payload, range_sort.rank_dtype(ranking.width)
        )
    ]
    assert len(ranked) == sum(len(text) - depth + 1 for text in blocks)
    ranks, prefixes = zip(*sorted(set(ranked)))
    assert list(prefixes) == sorted(set(prefixes)) and len(set(ranks)) == len(ranks)


def test_jobs_on_generated_documents(spark, generated_small):
    rows = read_stored_rows(generated_small, "documents", "doc_id", "text")

    def summarize(doc_id, size, spans, retained):
        removed = sum(end - start for start, end in spans)
        return doc_id, size, removed, len(spans), hashlib.sha256(retained).hexdigest()

    assert set(jobs.repeated_strings(spark, generated_small).collect()) == {
        summarize(*row) for row in expected_byte_dedup(rows, 50)
    }
    word_summaries = [
        summarize(*row, retained.encode())
        for *row, retained in expected_word_dedup(rows, 50)
    ]
    assert set(jobs.repeated_passages(spark, generated_small).collect()) == {
        (*row[:3], row[4]) for row in word_summaries
    }
