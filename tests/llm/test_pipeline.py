"""Test the output of each pipeline stage on typical and edge-case tables."""

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    create_documents_df,
    generate_edge_case_rows,
    read_stored_rows,
)
from tests.llm.test_packing import expected_pieces
from tillroll.llm.copies import replicate_documents
from tillroll.llm.recipe import pack_documents, read_table
from tillroll.llm.support.scratch import store


def unpack_pieces(sequences):
    for row in sequences:
        ends = [*row.offsets[1:], len(row.ids) // 4]
        for doc_id, piece, start, end in zip(
            row.doc_ids, row.pieces, row.offsets, ends
        ):
            yield doc_id, piece, row.ids[4 * start : 4 * end]


def test_stages_on_generated_documents(spark, generated):
    docs = read_table(spark, generated, "documents")
    input_dtypes, results = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = store(name, stage(spark, docs, generated))
        results.append(docs.collect())
    filtered, deduped, masked, mixed, packed = results

    retained_ids = {row.doc_id for row in filtered}
    labels = read_stored_rows(generated, "labels", "doc_id", "quality")
    assert sum(
        (doc_id in retained_ids) == bool(quality) for doc_id, quality in labels
    ) > 0.98 * len(labels)
    assert len({row.text for row in deduped}) == len(deduped) < len(filtered)
    assert sorted(row.doc_id for row in masked) == sorted(row.doc_id for row in deduped)
    assert any("@" in row.text for row in deduped) and not any(
        "@" in row.text for row in masked
    )
    assert all(row.n_chars == len(row.text) for row in masked)
    assert set(mixed) <= set(masked) and len(mixed) == pytest.approx(
        1.5 * len(masked), rel=0.1
    )
    first_piece_counts = Counter(
        doc_id for doc_id, piece, _ in unpack_pieces(packed) if piece == 0
    )
    assert first_piece_counts == Counter(row.doc_id for row in mixed)
    assert sorted(corpus_pipeline.run(spark, generated).collect()) == sorted(packed)


@pytest.fixture
def unlabelled(spark, tmp_path):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_each_stage_on_edge_case_rows(spark, unlabelled):
    docs = create_documents_df(spark, generate_edge_case_rows(3000))
    results = [stage(spark, docs, unlabelled) for _, stage in corpus_pipeline.STAGES]
    assert all(
        result.columns[: len(docs.columns)] == docs.columns for result in results[:-1]
    )
    filtered, deduped, masked, mixed = (
        Counter(row.doc_id for row in result.collect()) for result in results[:-1]
    )
    packed = Counter(doc_id for doc_id, _, _ in unpack_pieces(results[-1].collect()))
    assert filtered == Counter([2, 3, 4, 5, 6, 7, 7, 8, 9, 2**62])
    # Nearly all shingles in documents 8 and 9 are identical, so they share a fingerprint.
    assert deduped == Counter([-5, 2, 3, 4, 7, 8, 2**62])
    assert masked == Counter(doc_id for doc_id, _ in generate_edge_case_rows(0))
    assert masked - Counter([None]) <= mixed <= masked + masked
    assert set(packed) == set(masked) - {None} and packed[7] == 2


def test_sequences_contain_every_token_of_every_row(spark, unlabelled):
    rows = [*generate_edge_case_rows(3000), (2, "two")]
    docs = create_documents_df(spark, rows)
    sequences = corpus_pipeline.pack_sequences(spark, docs, unlabelled).collect()
    actual = Counter(
        (doc_id, piece, piece * 2048, len(ids) // 4, zlib.crc32(ids))
        for doc_id, piece, ids in unpack_pieces(sequences)
    )
    assert actual == expected_pieces(rows)
    assert all(row.offsets[0] == 0 and len(row.ids) <= 4 * 2048 for row in sequences)
    planned_ids = {row.sequence_id for row in pack_documents(docs).collect()}
    assert sorted(row.sequence_id for row in sequences) == sorted(planned_ids)


def test_empty_corpus(spark, unlabelled):
    create_documents_df(spark, []).write.parquet(f"{unlabelled}/documents.parquet")
    assert corpus_pipeline.run(spark, unlabelled).collect() == []


def test_copy_counts_are_distributed_across_duplicate_rows(spark):
    docs = create_documents_df(
        spark, [(1, "a"), (1, "a"), (2, "b"), (2, "b"), (3, "c"), (4, "d")]
    )
    decisions = spark.createDataFrame(
        [(1, 2), (1, 1), (2, 1), (3, 0)], "doc_id long, n int"
    )
    replicated = replicate_documents(docs, decisions, F.col("n"))
    assert sorted(row.text for row in replicated.collect()) == [*"aaab"]
