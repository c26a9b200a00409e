"""Utilities for encoding, partitioning and tokenizing documents."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import ColumnOrName, as_column
from tillroll.llm.support.arrays import offsets_from_sizes, concat_ranges
from tillroll.llm.support.scratch import store_by_address
from tillroll.llm.support.tasks import Batches, group_count

# Words are delimited by ASCII whitespace, matching bytes.split().
WORD = r"[^\x20\x09-\x0D]+"

PART_BYTES = 8 << 20
# A task buffers one output file for each part it writes from its input partition.
MAX_PARTS_PER_INPUT = 8
_CHUNK_BYTES = 1 << 20


def text_or_empty(text: ColumnOrName) -> Column:
    return F.coalesce(as_column(text).cast("string"), F.lit(""))


def encode_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select ``doc_id`` and UTF-8 encoded ``text``, dropping rows with a null id."""
    return docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        text_or_empty(text_column).cast("binary").alias("text"),
    ).dropna(subset="doc_id")


def chunk_batches(batches: Batches) -> Batches:
    """Split batches into chunks of about a megabyte of ``text`` to limit memory usage."""
    for batch in batches:
        cumulative_bytes = np.cumsum(pc.binary_length(batch["text"]).to_numpy())
        split_indices = np.flatnonzero(np.diff(cumulative_bytes // _CHUNK_BYTES)) + 1
        for start, end in pairwise([0, *split_indices, len(batch)]):
            yield batch.slice(start, end - start)


class Words:
    """The words of multiple texts stored in a single buffer, each followed by a space.

    Words are indexed globally across texts. ``bounds`` holds the index of each text's first word,
    and ``starts`` holds each word's byte offset in ``data``. Both have a trailing end offset.
    """

    def __init__(self, texts: Iterable[bytes]):
        counts, normalized_texts = [], []
        for words in map(bytes.split, texts):
            counts.append(len(words))
            normalized_texts.append(b" ".join([*words, b""]))
        self.data = b"".join(normalized_texts)
        self.counts = np.array(counts, np.int64)
        self.bounds = offsets_from_sizes(self.counts)
        space_offsets = np.flatnonzero(np.frombuffer(self.data, np.uint8) == ord(" "))
        self.starts = np.concatenate([[0], space_offsets + 1])

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``size``-word n-gram within a text."""
        counts = np.maximum(self.counts - size + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.bounds[:-1], counts
        )

    def spans(
        self, first: np.ndarray, size: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets in ``data`` of the ``size``-word n-grams at ``first``."""
        return self.starts[first], self.starts[first + size] - 1

    def phrases(self, first: np.ndarray, size: np.ndarray | int) -> Iterator[bytes]:
        """Iterate over the ``size``-word n-grams at ``first`` as space-separated bytes."""
        starts, ends = self.spans(first, size)
        return map(self.data.__getitem__, map(slice, starts.data, ends.data))


@dataclass(frozen=True)
class Parts:
    """A corpus hash-partitioned by id into parts of a few megabytes, for multi-pass algorithms.

    Each part has the same rows in the same order across passes and retries, so a position within
    a part is a compact, stable reference. Duplicate texts are distributed like any other rows.
    """

    rows: DataFrame
    count: int
    total_bytes: int
    input_partitions: int
    largest_input_bytes: int

    @classmethod
    def of(cls, texts: DataFrame) -> "Parts":
        row_overhead = 64
        partition_sizes = texts.groupBy(F.spark_partition_id().alias("input")).agg(
            F.sum(F.length("text") + row_overhead).alias("size")
        )
        stats = partition_sizes.agg(
            F.sum("size"), F.max("input") + 1, F.max("size")
        ).first()
        total_bytes, num_partitions, max_bytes = (value or 0 for value in stats)
        num_parts = group_count(texts.sparkSession, total_bytes, PART_BYTES)
        address = F.pmod(F.xxhash64("doc_id"), F.lit(num_parts))
        return cls(
            texts.withColumn("address", address),
            num_parts,
            total_bytes,
            num_partitions,
            max_bytes,
        )

    def stored(self) -> "Parts":
        """Write the corpus to a bucketed scratch table so that passes read parts without a shuffle.

        Persisted addresses are stable however they were assigned, so input partitions are split
        into parts locally, and rows with the same id may land in different parts. The input is
        shuffled by id first only if its partitions are too large, or so skewed that parts would be
        less than half full.
        """
        stride = max(1, self.largest_input_bytes)
        capacity = stride * max(1, self.input_partitions)
        if stride > MAX_PARTS_PER_INPUT * PART_BYTES or capacity > 2 * self.total_bytes:
            df = self.rows.repartition("address")
            num_parts = self.count
        else:
            num_parts = group_count(self.rows.sparkSession, capacity, PART_BYTES)
            offset = F.spark_partition_id().cast("long") * stride + F.pmod(
                F.xxhash64("doc_id"), stride
            )
            df = self.rows.withColumn(
                "address", F.floor(offset / math.ceil(capacity / num_parts))
            )
        return replace(
            self, rows=store_by_address("parts", df, num_parts), count=num_parts
        )


def read_part(part: pa.Table) -> tuple[np.ndarray, list[bytes]]:
    """Return the ids and texts of one part, sorted deterministically by id and then text."""
    order = pc.sort_indices(
        part, [("doc_id", "ascending"), ("text", "ascending")]
    ).to_numpy()
    return part["doc_id"].to_numpy()[order], part["text"].to_numpy()[order].tolist()
