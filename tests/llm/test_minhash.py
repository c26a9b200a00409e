"""Test that MinHash gives unbiased Jaccard similarity estimates for long and short texts."""

import random
from statistics import mean

import pytest

from tests.llm.corpora import (
    create_documents_df,
    generate_edge_case_rows,
    generate_text,
)
from tillroll.llm.minhash import MinHash, as_hex, with_fingerprints


def jaccard(*texts):
    left, right = (
        {tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)
    )
    return len(left & right) / len(left | right)


@pytest.mark.parametrize(
    "minhash", [MinHash(), MinHash(512, 1), MinHash(256, 2)], ids=repr
)
@pytest.mark.parametrize("words", [8, 40, 1500])
def test_estimates_are_accurate_and_unbiased(spark, minhash, words):
    rng = random.Random(9)
    prefixes = [generate_text(rng, words) for _ in range(60)]
    pairs = [
        tuple(f"{text} {generate_text(rng, words // 3)}" for _ in range(2))
        for text in prefixes
    ]
    similarity = minhash.likeness(minhash.fingerprint("a"), minhash.fingerprint("b"))
    rows = (
        spark.createDataFrame(pairs, "a string, b string")
        .select("*", similarity)
        .collect()
    )
    errors = [estimate - jaccard(a, b) for a, b, estimate in rows]
    assert abs(mean(errors)) < 0.02 and max(map(abs, errors)) < 0.15


def test_densification_does_not_inflate_short_text_similarity(spark):
    minhash = MinHash(bits=2)
    pairs = spark.createDataFrame(
        [(f"a{n}", f"b{n}") for n in range(40)], "a string, b string"
    )
    similarity = minhash.likeness(minhash.fingerprint("a"), minhash.fingerprint("b"))
    assert all(0 <= value < 0.2 for (value,) in pairs.select(similarity).collect())


@pytest.mark.parametrize("rows", [generate_edge_case_rows(), []], ids=["odd", "empty"])
def test_fingerprints_match_iff_words_match(spark, rows):
    fingerprints = with_fingerprints(create_documents_df(spark, rows)).select(
        "text", as_hex("fingerprint")
    )
    actual = [
        (tuple((text or "").encode().split()), digest)
        for text, digest in fingerprints.collect()
    ]
    assert len(actual) == len(rows) and all(len(digest) == 512 for _, digest in actual)
    assert (
        len(set(actual)) == len(dict(actual)) == len({digest for _, digest in actual})
    )


@pytest.mark.parametrize("shape", [(100, 8, 5), (4, 8, 5), (256, 3, 5), (256, 8, 0)])
def test_rejects_invalid_parameters(shape):
    with pytest.raises(ValueError):
        MinHash(*shape)
