"""Test that substring deduplication does not shuffle the corpus or its blocks between passes."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    create_documents_df,
    generate_edge_case_rows,
    generate_text,
)
from tests.llm.test_repeats import expected_byte_dedup, collect_results
from tests.support import count_shuffled_rows
from tillroll.llm.repeats import difference_cover, range_sort, remove_repeated_strings
from tillroll.llm.support import texts
from tillroll.llm.support.scratch import store_by_address


def generate_distinct_documents(spark, count, partitions):
    text = F.sha2(F.col("id").cast("string"), 512).alias("text")
    return spark.range(count, numPartitions=partitions).select(
        F.col("id").alias("doc_id"), text
    )


def test_documents_are_not_shuffled(spark):
    docs_df = generate_distinct_documents(spark, 5_000, partitions=4)
    assert (
        count_shuffled_rows(spark, lambda: remove_repeated_strings(docs_df).collect())
        < 2_500
    )


def test_cogroup_shuffles_ranks_but_not_blocks(spark, monkeypatch, capsys):
    def explain_and_store(purpose, df, num_addresses):
        df.explain()
        return store_by_address(purpose, df, num_addresses)

    monkeypatch.setattr(difference_cover, "store_by_address", explain_and_store)
    starts = np.packbits(np.arange(60) <= 60 - 11).tobytes()
    rows = [(address, b"abc" * 20, starts, None, None) for address in range(4)]
    blocks_df = store_by_address(
        "blocks", spark.createDataFrame(rows, difference_cover.SCHEMA), 4
    )
    level = difference_cover.RecursionLevel(1, 11, 240, 200)
    difference_cover.sort_suffixes(blocks_df, level, range_sort.rank_prefixes)
    plans = capsys.readouterr().out
    assert plans.count("FlatMapCoGroupsInArrow") == plans.count("Exchange") == 1


@pytest.mark.parametrize(
    "partitions, kept",
    [(4, "true"), (40, "true"), (1, "true"), (4, "doc_id < 500 OR doc_id = 1999")],
    ids=["even", "small", "large", "uneven"],
)
def test_part_size_is_bounded_for_any_input_partitioning(
    spark, monkeypatch, partitions, kept
):
    monkeypatch.setattr(texts, "PART_BYTES", 20_000)
    docs_df = generate_distinct_documents(spark, 2_000, partitions).filter(kept)
    initial_parts = texts.Parts.of(texts.encode_texts(docs_df, "doc_id", "text"))
    parts = initial_parts.stored()
    sizes = dict(parts.rows.groupBy("address").agg(F.sum(F.length("text"))).collect())
    assert (
        sum(sizes.values()) == 128 * docs_df.count()
        and max(sizes.values()) <= texts.PART_BYTES
    )
    assert (
        set(sizes) <= set(range(parts.count)) and parts.count <= 2 * initial_parts.count
    )


def test_edge_case_rows_duplicated_across_partitions(spark):
    rng = random.Random(4)
    rows = generate_edge_case_rows(long_words=200) + [
        (100 + n, generate_text(rng, 40)) for n in range(20)
    ]
    docs_df = create_documents_df(spark, rows).coalesce(1)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(texts, "PART_BYTES", 4_000)
        duplicated_df = spark.createDataFrame(
            docs_df.rdd.union(docs_df.rdd), docs_df.schema
        )
        parts = texts.Parts.of(
            texts.encode_texts(duplicated_df, "doc_id", "text")
        ).stored()
        assert parts.rows.filter("doc_id = 7").select("address").distinct().count() == 2
        assert collect_results(
            remove_repeated_strings(duplicated_df)
        ) == expected_byte_dedup(rows * 2, 50)


def test_store_by_address_leaves_catalog_and_config_unchanged(spark):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.catalog.listTables(), spark.conf.get(config_key)
    stored_df = store_by_address("parts", spark.range(5).toDF("address"), 5)
    assert (
        spark.catalog.listTables(),
        spark.conf.get(config_key),
    ) == before and stored_df.count() == 5
