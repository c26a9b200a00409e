"""Test that importance resampling retains unlabelled high-quality documents."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    create_documents_df,
    normalize_rows,
    generate_edge_case_rows,
    generate_text,
    read_stored_rows,
)
from tillroll.llm.quality import gumbel_noise, resample_by_quality
from tillroll.llm.recipe import read_table

LABELS_SCHEMA = "doc_id long, quality int"


def test_held_out_accuracy(spark, generated):
    labels = read_table(spark, generated, "labels").filter("doc_id % 2 = 0")
    result = resample_by_quality(read_table(spark, generated, "documents"), labels)
    keep_by_id = {row.doc_id: row.keep for row in result.collect()}
    held_out = [
        row
        for row in read_stored_rows(generated, "labels", "doc_id", "quality")
        if row[0] % 2
    ]
    positives = [keep_by_id[doc_id] for doc_id, quality in held_out if quality]
    negatives = [keep_by_id[doc_id] for doc_id, quality in held_out if not quality]
    assert sum(positives) >= 0.98 * len(positives) and sum(negatives) <= 0.1 * len(
        negatives
    )


def test_samples_exactly_k_regardless_of_partitioning(spark):
    rng = random.Random(5)
    # Every fourth text is corrupted on purpose for this test.
    rows = [(n, generate_text(rng, 200)) for n in range(200)]
    rows = [
        (n, text if n % 4 else text.upper().replace(" ", "!! ")) for n, text in rows
    ]
    labels = spark.createDataFrame(
        [(n, int(n % 4 > 0)) for n in range(100)], LABELS_SCHEMA
    )
    docs = create_documents_df(spark, rows)
    result = sorted(resample_by_quality(docs, labels, k=150, max_labels=80).collect())
    assert [row.keep for row in result] == [n % 4 > 0 for n in range(200)]
    assert sorted(row.draw for row in result) == list(range(1, 201))
    repartitioned_result = resample_by_quality(
        docs.repartition(7), labels, k=150, max_labels=80
    )
    assert sorted(repartitioned_result.collect()) == result


def test_gumbel_noise_samples_in_proportion_to_weight(spark):
    first_id = F.col("id") * 2
    higher_weight_wins = math.log(3) + gumbel_noise(first_id, 0) > gumbel_noise(
        first_id + 1, 0
    )
    win_rate = spark.range(20_000).agg(F.avg(higher_weight_wins.cast("int"))).first()[0]
    assert win_rate == pytest.approx(0.75, abs=0.01)


@pytest.mark.parametrize(
    "labelled", [[], [(4, 1), (5, None), (None, 0), (99, 0)], [(7, 0), (7, 1)]]
)
def test_single_class_labels_retain_all_non_blank_texts(spark, labelled):
    rows = generate_edge_case_rows()
    result = resample_by_quality(
        create_documents_df(spark, rows), spark.createDataFrame(labelled, LABELS_SCHEMA)
    )
    expected = sorted(
        (doc_id, bool(text.encode().split())) for doc_id, text in normalize_rows(rows)
    )
    assert sorted(result.select("doc_id", "keep").collect()) == expected


def test_empty_table(spark):
    result = resample_by_quality(
        create_documents_df(spark, []), spark.createDataFrame([(1, 1)], LABELS_SCHEMA)
    )
    assert result.collect() == [] and result.columns == [
        "doc_id",
        "log_weight",
        "draw",
        "keep",
    ]
