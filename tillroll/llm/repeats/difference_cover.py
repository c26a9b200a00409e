"""Distributed suffix sorting with the difference cover modulo 3 (Kärkkäinen and Sanders, 2003).

The *sample* is every position not divisible by 3. The symbol triples at those positions are sorted
and assigned lexicographic *names*, and the suffixes of the reduced string of names are sorted
recursively. For any two suffixes, a common shift of at most two symbols puts both in the sample,
so the sample ranks are enough to merge all suffixes. Suffixes with equal prefixes share a rank.

Only prefixes of a given depth are compared, and each level divides the depth by three. The
recursion therefore ends after a few levels, regardless of corpus size or repeat length.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.repeats import range_sort
from tillroll.llm.repeats.range_sort import (
    Block,
    Ordering,
    Ranking,
    marked_starts,
    rank_dtype,
)
from tillroll.llm.support import packets
from tillroll.llm.support.arrays import (
    max_bit_length,
    stable_argsort,
    find_runs,
    sliding_view,
)
from tillroll.llm.support.scratch import discard, store_by_address
from tillroll.llm.support.tasks import (
    Batches,
    arrow_schema,
    map_batches,
    map_group_pairs,
)

SCHEMA = "address long, symbols binary, starts binary, owners binary, ranks binary"

# Below this depth no full triple follows the first two symbols, so symbols are compared directly.
_MIN_RECURSIVE_DEPTH = 5

Outcome = TypeVar("Outcome")


@dataclass(frozen=True)
class RecursionLevel:
    """Symbol width in bytes, prefix depth, and estimated symbol and suffix counts for one level."""

    width: int
    depth: int
    symbols: float
    suffixes: float

    @property
    def triples(self) -> int:
        """Number of full triples that fit in a prefix after any shift into the sample."""
        return (self.depth - 2) // 3


def block_to_row(block: Block) -> pa.Table:
    """Convert a block to a single-row table matching :data:`SCHEMA`."""
    return pa.Table.from_pylist([block], arrow_schema(SCHEMA))


def sort_suffixes(
    blocks_df: DataFrame,
    level: RecursionLevel,
    sort_fn: Callable[[DataFrame, Ordering, float], Outcome],
) -> Outcome:
    """Sort the marked suffixes of a materialized table of blocks, then discard that table.

    ``sort_fn`` is one of the two sorts in :mod:`.range_sort` and determines the return value.
    """
    ordering: Ordering = _SymbolOrdering(level.width, level.depth)
    if level.depth >= _MIN_RECURSIVE_DEPTH:
        reduced_df, name_width = _name_triples(blocks_df, level)
        next_level = RecursionLevel(
            name_width, level.triples, level.symbols * 2 / 3, level.suffixes * 2 / 3
        )
        sample_ranking = sort_suffixes(reduced_df, next_level, range_sort.rank_prefixes)
        unranked_df = blocks_df
        blocks_df = _apply_ranks_to_blocks(
            blocks_df, sample_ranking, partial(_with_ranks, level.width)
        )
        discard(unranked_df)
        ordering = _CoverOrdering(level, rank_dtype(sample_ranking.width)["rank"])
    result = sort_fn(blocks_df, ordering, level.suffixes)
    discard(blocks_df)
    return result


def _name_triples(blocks_df: DataFrame, level: RecursionLevel) -> tuple[DataFrame, int]:
    """Name the sampled triples and return the reduced blocks and the name width in bytes."""
    if level.width == 1:
        reduced_df = map_batches(blocks_df, _name_byte_triples, SCHEMA)
        return (
            store_by_address("names", reduced_df, range_sort.block_count(blocks_df)),
            3,
        )
    ranking = range_sort.rank_prefixes(
        blocks_df, _SampledTriples(level.width), level.symbols * 2 / 3
    )
    reduce_fn = partial(_reduce_from_names, level.width, ranking.width)
    return _apply_ranks_to_blocks(blocks_df, ranking, reduce_fn), ranking.width


def _apply_ranks_to_blocks(
    blocks_df: DataFrame,
    ranking: Ranking,
    update_fn: Callable[[Block, np.ndarray], Block],
) -> DataFrame:
    """Cogroup each block with its suffix ranks, apply ``update_fn`` and materialize the result."""
    reply_dtype = rank_dtype(ranking.width)

    def update_block(_: int, block: pa.Table, replies: pa.Table) -> pa.Table:
        return block_to_row(
            update_fn(block.to_pylist()[0], packets.receive(replies, reply_dtype))
        )

    updated_df = map_group_pairs(
        blocks_df, ranking.replies, "address", update_block, SCHEMA
    )
    updated_df = store_by_address(
        "blocks", updated_df, range_sort.block_count(blocks_df)
    )
    discard(ranking.replies)
    return updated_df


def _one_third_length(block: Block, width: int) -> int:
    return len(block["symbols"]) // width // 3


def _sample_index(positions: np.ndarray, num_triples: int) -> np.ndarray:
    """Map positions to indices in the reduced string, ordered 1, 4, 7, ... then 2, 5, 8, ..."""
    triple_indices = positions // 3
    return triple_indices + (positions - 3 * triple_indices - 1) * num_triples


def _build_reduced_block(block: Block, width: int, names: bytes) -> Block:
    """Build a block from ``names``, marking the sample positions that marked suffixes need."""
    num_triples = _one_third_length(block, width)
    is_marked = np.unpackbits(np.frombuffer(block["starts"], np.uint8))[
        : 3 * num_triples
    ]
    needs_rank = is_marked.copy()
    needs_rank[1:] |= is_marked[:-1]
    needs_rank[2:] |= is_marked[:-2]
    starts = np.packbits(np.concatenate([needs_rank[1::3], needs_rank[2::3]]))
    return {"address": block["address"], "symbols": names, "starts": starts.tobytes()}


def _name_byte_triples(batches: Batches) -> Batches:
    """Use each byte triple as its own name, since its numeric value already preserves order."""
    for block in range_sort.iter_blocks(batches):
        padded = block["symbols"] + bytes(2)
        size = 3 * _one_third_length(block, 1)
        names = padded[1 : 1 + size] + padded[2 : 2 + size]
        yield from block_to_row(_build_reduced_block(block, 1, names)).to_batches()


def _reduce_from_names(
    width: int, name_width: int, block: Block, named: np.ndarray
) -> Block:
    num_triples = _one_third_length(block, width)
    names = np.zeros(2 * num_triples, ">u8")
    names[_sample_index(named["position"].astype(np.int64), num_triples)] = named[
        "rank"
    ]
    return _build_reduced_block(
        block, width, names.view(np.uint8).reshape(-1, 8)[:, -name_width:].tobytes()
    )


def _with_ranks(width: int, block: Block, ranked: np.ndarray) -> Block:
    ranks = np.zeros(2 * _one_third_length(block, width), ranked.dtype["rank"])
    ranks[ranked["position"]] = ranked["rank"]
    return block | {"ranks": packets.pack(ranks)}


class _SymbolOrdering:
    """Order suffixes directly, shuffling the full prefix as the sort key."""

    def __init__(self, width: int, depth: int):
        self.width, self.depth = width, depth
        self.fields = [("key", f"S{width * depth}")]

    def starts(self, block: Block) -> np.ndarray:
        return marked_starts(block)

    def describe(self, block: Block, starts: np.ndarray) -> dict[str, np.ndarray]:
        return {
            "key": sliding_view(block["symbols"], dict(self.fields)["key"])[
                starts * self.width
            ]
        }

    def rank(self, records: np.ndarray) -> np.ndarray:
        return _dense_rank(
            _composite_sort_key(_to_integer_columns(records["key"]))
        ).view(np.int64)


class _SampledTriples(_SymbolOrdering):
    def __init__(self, width: int):
        super().__init__(width, 3)

    def starts(self, block: Block) -> np.ndarray:
        is_sampled = np.ones(max(0, len(block["symbols"]) // self.width - 2), bool)
        is_sampled[::3] = False
        return np.flatnonzero(is_sampled)


class _CoverOrdering:
    """Order suffixes using the ranks of the two sample positions among their first three.

    Each record also carries a two-symbol ``head`` and a short ``tail`` for the symbols that those
    ranks may not cover.
    """

    # For each pair of position residues, the two rank fields that correspond to the same shift.
    _MEETINGS = (
        (1, "first", 2, "first"),
        (0, "first", 1, "second"),
        (0, "second", 2, "second"),
    )

    def __init__(self, level: RecursionLevel, rank: np.dtype):
        self.width, self.depth = level.width, level.depth
        self._covered = 3 * level.triples
        self._rank = rank
        self.fields = [
            ("head", f"S{2 * self.width}"),
            ("first", rank.str),
            ("second", rank.str),
            ("tail", f"S{(self.depth - self._covered) * self.width}"),
        ]

    def starts(self, block: Block) -> np.ndarray:
        return marked_starts(block)

    def describe(self, block: Block, starts: np.ndarray) -> dict[str, np.ndarray]:
        ranks = packets.unpack(block["ranks"], self._rank)
        num_triples = _one_third_length(block, self.width)
        residues, dtypes = starts % 3, dict(self.fields)
        return {
            "head": sliding_view(block["symbols"], dtypes["head"])[starts * self.width],
            "first": ranks[_sample_index(starts + (residues == 0), num_triples)],
            "second": ranks[_sample_index(starts + 2 - (residues == 1), num_triples)],
            "tail": sliding_view(block["symbols"], dtypes["tail"])[
                (starts + self._covered) * self.width
            ],
        }

    def rank(self, records: np.ndarray) -> np.ndarray:
        """Count the smaller prefixes for each record by merging residue classes pairwise."""
        head = _composite_sort_key(_to_integer_columns(records["head"]))
        tail = _composite_sort_key(_to_integer_columns(records["tail"]))
        if (
            max_bit_length(head)
            + max_bit_length(records["first"])
            + max_bit_length(tail)
            > 64
        ):
            head, tail = _dense_rank(head), _dense_rank(tail)
        residues = records["position"] % 3
        by_residue = [np.flatnonzero(residues == residue) for residue in range(3)]
        doubled_ranks = np.zeros(len(records), np.int64)
        for left, left_field, right, right_field in self._MEETINGS:
            pair_indices = np.concatenate([by_residue[left], by_residue[right]])
            ranks = [
                records[left_field][by_residue[left]],
                records[right_field][by_residue[right]],
            ]
            keys = _composite_sort_key(
                [head[pair_indices], np.concatenate(ranks), tail[pair_indices]]
            )
            order = stable_argsort(keys)
            starts, lengths = find_runs(keys[order])
            is_left = order < len(by_residue[left])
            num_smaller = np.repeat(starts, lengths)
            num_smaller_left = (np.cumsum(is_left) - is_left)[num_smaller]
            # A suffix's own residue class is counted in both its merges, the others in one each.
            rank_in_class = np.where(
                is_left, num_smaller_left, num_smaller - num_smaller_left
            )
            doubled_ranks[pair_indices[order]] += 2 * num_smaller - rank_in_class
        return doubled_ranks // 2


def _to_integer_columns(strings: np.ndarray) -> list[np.ndarray]:
    """Split fixed-length byte strings into integer columns, most significant first."""
    pad_bytes = -strings.itemsize % 4
    padded = strings.astype(f"S{strings.itemsize + pad_bytes}")
    *full_columns, last_column = (
        padded.view(">u4").reshape(len(strings), padded.itemsize // 4).T
    )
    return [*full_columns, last_column >> 8 * pad_bytes]


def _composite_sort_key(columns: list[np.ndarray]) -> np.ndarray:
    """Pack the columns into one integer key per row, preserving lexicographic order and ties."""
    key = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        column = column.astype(np.uint64)
        column -= column.min(initial=2**64 - 1)
        if max_bit_length(key) + max_bit_length(column) > 64:
            key = _dense_rank(key)
        if max_bit_length(key) + max_bit_length(column) > 64:
            column = _dense_rank(column)
        key = key << np.uint64(max_bit_length(column)) | column
    return key


def _dense_rank(keys: np.ndarray) -> np.ndarray:
    """Return each key's zero-based dense rank: the number of distinct smaller keys."""
    order = stable_argsort(keys)
    ranks = np.zeros(len(keys), np.uint64)
    ranks[order[1:]] = np.cumsum(np.diff(keys[order]) != 0, dtype=np.uint64)
    return ranks
