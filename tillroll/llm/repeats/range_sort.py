"""Distributed sample sort that orders the suffixes of many strings by a fixed-length prefix.

Strings are stored as one block per row: an ``address``, the ``symbols`` as fixed-width big-endian
integers, and a bitmap of the suffix ``starts`` to sort. Sampled prefixes (splitters) define range
partitions of equal size. Each block shuffles its suffixes to their ranges, which reply with the
results. Suffixes equal to a splitter are resolved locally, so frequent prefixes cause no skew.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.support import packets
from tillroll.llm.support.arrays import sliding_view
from tillroll.llm.support.scratch import discard, store
from tillroll.llm.support.tasks import Batches, group_count, map_batches

SUFFIXES_PER_RANGE = 1 << 18
# Capped because the splitters are broadcast. Larger inputs get larger ranges instead.
MAX_RANGES = 1 << 20
# Large sorts process their ranges in up to this many passes to reduce peak disk usage.
MAX_PASSES = 2
RANGES_PER_PASS = 48

_SAMPLES_PER_RANGE = 32
# At that sample size, a range reaches this multiple of its expected size with probability < 1e-20.
_RANGE_HEADROOM = 4
_LEAD_BYTES = 8

Block = dict[str, int | bytes]


class Ordering(Protocol):
    """Shuffle record format and comparison for sorting suffixes by their first ``depth`` symbols."""

    width: int
    depth: int
    fields: list[tuple[str, str]]

    def starts(self, block: Block) -> np.ndarray:
        """Return the start positions of the suffixes to sort."""

    def describe(self, block: Block, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Return the sort key ``fields`` for the suffixes at ``starts``."""

    def rank(self, records: np.ndarray) -> np.ndarray:
        """Return ranks below ``len(records)`` that preserve prefix order and ties."""


@dataclass(frozen=True)
class Ranking:
    """Materialized packets with each suffix's ``position`` and a ``rank`` of up to ``width`` bytes."""

    replies: DataFrame
    width: int


class _OutgoingSuffixes(NamedTuple):
    """A block's records to shuffle, their target ranges, and its locally resolved replies."""

    records: np.ndarray
    targets: np.ndarray
    settled: np.ndarray


def rank_dtype(width: int) -> np.dtype:
    return np.dtype([("position", "u4"), ("rank", "u4" if width <= 4 else "u8")])


def marked_starts(block: Block) -> np.ndarray:
    return np.flatnonzero(
        np.unpackbits(np.frombuffer(block["starts"], np.uint8)).view(bool)
    )


def block_count(strings: DataFrame) -> int:
    return (strings.agg(F.max("address")).first()[0] or 0) + 1


def iter_blocks(batches: Batches) -> Iterator[Block]:
    for batch in batches:
        for row in range(len(batch)):
            yield batch.slice(row, 1).to_pylist()[0]


def rank_prefixes(strings: DataFrame, ordering: Ordering, count: float) -> Ranking:
    """Rank approximately ``count`` suffixes by ascending prefix. Equal prefixes share a rank."""
    partitioner = _RangePartitioner(strings, ordering, count)
    stride = partitioner.size * _RANGE_HEADROOM
    width = math.ceil(((partitioner.count // 2 + 1) * stride).bit_length() / 8)
    record_dtype = np.dtype([("position", "u4"), *ordering.fields])
    reply_dtype = rank_dtype(width)

    def build_requests(
        block: Block, _: np.ndarray, starts: np.ndarray, range_ids: np.ndarray
    ) -> _OutgoingSuffixes:
        is_splitter = range_ids % 2 == 1
        splitter_ranks = (range_ids[is_splitter] // 2 + 1) * stride - 1
        local_replies = packets.make_records(
            reply_dtype, position=starts[is_splitter], rank=splitter_ranks
        )
        fields = ordering.describe(block, starts[~is_splitter])
        records = packets.make_records(
            record_dtype, position=starts[~is_splitter], **fields
        )
        return _OutgoingSuffixes(records, range_ids[~is_splitter], local_replies)

    def rank_range(range_id: int, records: np.ndarray) -> tuple[slice, np.ndarray]:
        if len(records) >= stride:
            raise RuntimeError(
                f"a range has {len(records)} suffixes, too many to number"
            )
        ranks = range_id // 2 * stride + ordering.rank(records)
        return slice(None), packets.make_records(
            reply_dtype, position=records["position"], rank=ranks
        )

    return Ranking(
        partitioner.exchange(build_requests, record_dtype, reply_dtype, rank_range),
        width,
    )


def later_prefixes(strings: DataFrame, ordering: Ordering, count: float) -> DataFrame:
    """Return materialized packets of positions whose prefix also occurs with a smaller owner id.

    Each block's packed ``owners`` is run-length encoded: the owner ids, followed by the number of
    consecutive suffix starts for each.
    """
    record_dtype = np.dtype([("position", "u4"), ("owner", "i8"), *ordering.fields])

    def build_requests(
        block: Block, indices: np.ndarray, starts: np.ndarray, range_ids: np.ndarray
    ) -> _OutgoingSuffixes:
        owners = np.repeat(*packets.unpack(block["owners"], "i8").reshape(2, -1))[
            indices
        ]
        is_duplicate = range_ids % 2 == 1
        is_duplicate[is_duplicate] = _after_first_owner(
            range_ids[is_duplicate], owners[is_duplicate]
        )
        fields = ordering.describe(block, starts[~is_duplicate]) | {
            "owner": owners[~is_duplicate]
        }
        records = packets.make_records(
            record_dtype, position=starts[~is_duplicate], **fields
        )
        return _OutgoingSuffixes(
            records, range_ids[~is_duplicate], starts[is_duplicate].astype("u4")
        )

    def find_duplicates(_: int, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        is_duplicate = _after_first_owner(
            ordering.rank(records), records["owner"].astype(np.int64)
        )
        return is_duplicate, records["position"][is_duplicate]

    return _RangePartitioner(strings, ordering, count).exchange(
        build_requests, record_dtype, "u4", find_duplicates
    )


def _after_first_owner(ranks: np.ndarray, owners: np.ndarray) -> np.ndarray:
    min_owners = np.full(ranks.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_owners, ranks, owners)
    return owners > min_owners[ranks]


class _RangePartitioner:
    """Range-partition suffixes using sampled splitters.

    Range ``2 i`` holds the keys just below splitter ``i``, and range ``2 i + 1`` those equal to it.
    """

    def __init__(self, strings: DataFrame, ordering: Ordering, num_suffixes: float):
        spark = strings.sparkSession
        target_num_ranges = min(
            MAX_RANGES, group_count(spark, num_suffixes, SUFFIXES_PER_RANGE)
        )
        self.size = max(_SAMPLES_PER_RANGE, math.ceil(num_suffixes / target_num_ranges))
        splitters = _sample_splitters(strings, ordering, _SAMPLES_PER_RANGE / self.size)
        self.count = 2 * len(splitters) + 1
        self._passes = max(1, min(MAX_PASSES, target_num_ranges // RANGES_PER_PASS))
        self._splitters = spark.sparkContext.broadcast(splitters)
        self._strings, self._ordering = strings, ordering

    def exchange(
        self,
        build_requests: Callable[..., _OutgoingSuffixes],
        record_dtype: DTypeLike,
        reply_dtype: DTypeLike,
        responder: packets.Responder,
    ) -> DataFrame:
        """Shuffle suffixes to their ranges via ``build_requests`` and materialize the replies."""
        ordering = self._ordering
        splitters = self._splitters
        num_blocks = block_count(self._strings)
        request_route = packets.Route(record_dtype, self.count)
        reply_route = packets.Route(reply_dtype, num_blocks)

        def build_pass(pass_index: int) -> DataFrame:
            active_ranges = range(
                *(self.count * n // self._passes for n in (pass_index, pass_index + 1))
            )

            def emit_packets(batches: Batches) -> Batches:
                for block in iter_blocks(batches):
                    starts = ordering.starts(block)
                    source_address = block["address"]
                    offsets = starts * ordering.width
                    indices, range_ids = _assign_ranges(
                        block["symbols"], offsets, splitters.value, active_ranges
                    )
                    outgoing = build_requests(
                        block, indices, starts[indices], range_ids
                    )
                    yield from packets.settled(
                        outgoing.settled, source_address
                    ).to_batches()
                    yield from request_route.send(
                        outgoing.records, outgoing.targets, source_address
                    ).to_batches()

            requests_df = map_batches(self._strings, emit_packets, packets.SCHEMA)
            return packets.request_reply(
                requests_df, request_route, reply_route, responder
            )

        return store("sorted", *map(build_pass, range(self._passes)))


def _sample_splitters(
    strings: DataFrame, ordering: Ordering, fraction: float
) -> np.ndarray:
    key_dtype = f"S{ordering.width * ordering.depth}"

    def sample_keys(batches: Batches) -> Batches:
        for block in iter_blocks(batches):
            starts = ordering.starts(block)
            rng = np.random.default_rng(block["address"])
            sampled_starts = rng.choice(
                starts, rng.binomial(len(starts), fraction), replace=False
            )
            keys = sliding_view(block["symbols"], key_dtype)[
                sampled_starts * ordering.width
            ]
            yield pa.record_batch({"key": pa.array(keys.tolist(), pa.binary())})

    samples_df = map_batches(
        strings.select("address", "symbols", "starts"), sample_keys, "key binary"
    )
    samples_df = store("samples", samples_df)
    indexed_df = samples_df.orderBy("key").withColumn(
        "place", F.monotonically_increasing_id()
    )
    keys = indexed_df.filter(F.col("place") % _SAMPLES_PER_RANGE == 0).toArrow()["key"]
    discard(samples_df)
    return np.unique(np.array(keys.to_pylist(), key_dtype))


def _assign_ranges(
    data: bytes, offsets: np.ndarray, splitters: np.ndarray, active_ranges: range
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into ``offsets`` and range ids of the prefixes in ``active_ranges``.

    Most prefixes are assigned by comparing only their first eight bytes, read as an integer.
    """
    unused_bits = np.uint64(8 * max(0, _LEAD_BYTES - splitters.itemsize))
    short_keys = sliding_view(data + bytes(_LEAD_BYTES), ">u8")[offsets] >> unused_bits
    short_splitters = splitters.astype(f"S{_LEAD_BYTES}").view(">u8") >> unused_bits
    bounds = np.concatenate([[np.uint64(0)], short_splitters, [np.uint64(2**64 - 1)]])
    low = bounds[(active_ranges.start + 1) // 2]
    high = bounds[(active_ranges.stop + 1) // 2]
    indices = np.flatnonzero((short_keys >= low) & (short_keys <= high))

    short_keys = short_keys[indices]
    splitter_indices = np.searchsorted(short_splitters, short_keys)
    ties = np.flatnonzero(bounds[splitter_indices + 1] == short_keys)
    full_keys = sliding_view(data, splitters.dtype.str)[offsets[indices[ties]]]
    range_ids = 2 * splitter_indices
    range_ids[ties] = np.searchsorted(splitters, full_keys) + np.searchsorted(
        splitters, full_keys, "right"
    )
    is_active = (range_ids >= active_ranges.start) & (range_ids < active_ranges.stop)
    return indices[is_active], range_ids[is_active]
