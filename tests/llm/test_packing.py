"""Test that pieces match the tokenizer's output and that sequences are valid and tightly packed."""

import math
import os
import random
import struct
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    create_documents_df,
    normalize_rows,
    generate_edge_case_rows,
    read_stored_rows,
)
from tillroll.llm import jobs, recipe
from tillroll.llm.packing import (
    assemble_sequences,
    pack_pieces,
    sequences,
    token_pieces,
)
from tillroll.llm.packing.grouping import (
    optimal_configurations,
    plan_packing,
    round_up_lengths,
)
from tillroll.llm.packing.tokens import build_text_encoder

PIECES_SCHEMA = "doc_id long, piece int, length long"


def get_tokenizer_path(name=recipe.TOKENIZER_FILE):
    return Path(os.environ["TOKENIZER_DIR"], name)


def encode_packed_ids(tokenizer, text, *suffix_ids):
    ids = [*tokenizer.encode(text, add_special_tokens=False).ids, *suffix_ids]
    return struct.pack(f"<{len(ids)}I", *ids)


def expected_pieces(rows):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path()))
    pieces = Counter()
    for doc_id, text in normalize_rows(rows):
        ids = encode_packed_ids(tokenizer, text, 0)
        for index in range(math.ceil(len(ids) / 8192)):
            piece_bytes = ids[index * 8192 : (index + 1) * 8192]
            pieces[
                doc_id,
                index,
                index * 2048,
                len(piece_bytes) // 4,
                zlib.crc32(piece_bytes),
            ] += 1
    return pieces


def count_valid_sequences(placements, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


def count_planned_sequences(lengths, capacity, num_groups=64, small_fraction=0.25):
    plan = plan_packing(Counter(lengths), capacity, num_groups, small_fraction)
    piece_ranks = sorted((p.length, p.first + n) for p in plan for n in range(p.count))
    assert piece_ranks == sorted(
        (size, n) for size, c in Counter(lengths).items() for n in range(c)
    )
    placements = [
        (
            p.sequence + n // p.per_sequence,
            p.offset + n % p.per_sequence * p.length,
            p.length,
        )
        for p in plan
        for n in range(p.count)
    ]
    return count_valid_sequences(placements, capacity)


@pytest.mark.parametrize("name", [recipe.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer(name):
    tokenizer_json = get_tokenizer_path(name).read_text(encoding="utf-8")
    encode = build_text_encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    edge_cases = st.sampled_from(
        [*"aJsTéÉßÿ×İΣ.,!)'1 \n\x1c ̌", "'ll", "<|endoftext|>"]
    )
    texts = (
        st.text()
        | st.text(st.characters(max_codepoint=255))
        | st.lists(edge_cases).map("".join)
    )

    @given(st.lists(texts, max_size=3))
    @settings(max_examples=1500, deadline=None)
    def assert_encodings_match(samples):
        encoded = encode(pa.array([sample.encode() for sample in samples], pa.binary()))
        assert encoded.to_pylist() == [
            encode_packed_ids(tokenizer, sample) for sample in samples
        ]

    assert_encodings_match()


def test_groups_have_equal_cardinality():
    assert round_up_lengths({10: 1, 11: 2, 15: 1, 16: 1, 20: 1}, 3) == {
        11: 2,
        15: 2,
        20: 2,
    }


def test_configurations_beat_best_fit_on_its_worst_case():
    # On this input, best-fit decreasing needs 11 sequences for every 9 in the optimal packing.
    demand = {510: 600, 270: 600, 260: 600, 230: 1200}
    assert sorted(optimal_configurations(demand, 1000)) == [
        ([270, 270, 230, 230], 300),
        ([510, 260, 230], 600),
    ]
    assert (
        count_planned_sequences(list(Counter(demand).elements()), 1000, 5, 0.2) == 900
    )


@given(
    st.lists(st.integers(1, 40), max_size=150), st.integers(1, 12), st.floats(0.01, 1)
)
@settings(max_examples=300, deadline=None)
def test_every_plan_is_valid(lengths, num_groups, small_fraction):
    assert (
        count_planned_sequences(lengths, 40, num_groups, small_fraction)
        >= sum(lengths) / 40
    )


def test_typical_lengths_need_minimal_padding():
    rng = random.Random(4)
    lengths = [int(rng.lognormvariate(6.4, 1)) % 2048 + 1 for _ in range(50_000)]
    assert count_planned_sequences(lengths, 2048) <= 1.001 * sum(lengths) / 2048


@pytest.mark.parametrize("rows", [generate_edge_case_rows(), []], ids=["odd", "empty"])
def test_edge_case_tables(spark, rows):
    packed = recipe.pack_documents(create_documents_df(spark, rows)).collect()
    assert Counter(row[:5] for row in packed) == expected_pieces(rows)
    count_valid_sequences([(r.sequence_id, r.offset, r.length) for r in packed], 2048)


def test_job_on_generated_documents(spark, generated):
    packed = jobs.packed_pieces(spark, generated).collect()
    rows = read_stored_rows(generated, "documents", "doc_id", "text")
    assert Counter(row[:5] for row in packed) == expected_pieces(rows)
    num_sequences = count_valid_sequences(
        [(r.sequence_id, r.offset, r.length) for r in packed], 2048
    )
    assert num_sequences <= math.ceil(sum(row.length for row in packed) / 2048) + 1


def test_duplicate_pieces_preserve_columns_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(sequences, "MAX_BROADCAST_PLACEMENTS", 0)
    pieces = spark.createDataFrame([(n // 2, 0, 3) for n in range(900)], PIECES_SCHEMA)
    packed = pack_pieces(
        pieces.selectExpr("*", "'x' AS rank", "'x' AS offset"), 10
    ).collect()
    assert len(packed) == 900 and {row.rank for row in packed} == {"x"}
    assert (
        count_valid_sequences([(r.sequence_id, r.offset, r.length) for r in packed], 10)
        == 300
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_pieces(spark.createDataFrame([(1, 0, length)], PIECES_SCHEMA), 10)


def test_assembled_sequences_contain_every_piece(spark):
    pieces = token_pieces(
        create_documents_df(spark, generate_edge_case_rows(300)),
        get_tokenizer_path(),
        64,
        0,
    )
    packed = pack_pieces(pieces, 64)
    sequences_by_id = {
        row.sequence_id: row for row in assemble_sequences(packed).collect()
    }
    for piece in packed.collect():
        sequence = sequences_by_id[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert (piece.doc_id, piece.offset) in zip(sequence.doc_ids, sequence.offsets)
