"""A count-min sketch of each key's document frequency (Cormode and Muthukrishnan, 2005).

To distinguish a count of one from two, the sketch must be wider than the number of keys, so it
grows with the corpus and is never collected in one place. Each corpus partition builds a local
sketch and emits its non-zero cells. These are summed per tile, and each partition is sent those of
its cells that reached two. Collisions can only increase a count, so there are no false negatives.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.support import packets
from tillroll.llm.support.arrays import mix, stable_argsort, find_runs
from tillroll.llm.support.tasks import group_count, map_groups
from tillroll.llm.support.texts import Parts, read_part

# These settings give a false positive rate of about 0.1% for unique keys.
DEPTH = 2
CELLS_PER_KEY = 32
ENTRIES_PER_TILE = 1 << 20

_CELL = np.dtype([("index", "u8"), ("count", "u1")])

# Maps a partition's texts to the text index and hash of every key occurrence.
KeyReader = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]


class CountMinSketch:
    """A sketch sized for an estimated number of ``keys``. A bad estimate only affects run time."""

    def __init__(self, spark: SparkSession, keys: float):
        num_tiles = group_count(spark, keys * DEPTH, ENTRIES_PER_TILE)
        self._width = max(1, math.ceil(keys * CELLS_PER_KEY))
        self._tile = math.ceil(self._width * DEPTH / num_tiles)
        self._to_tiles = packets.Route(_CELL, num_tiles)

    def crowded_cells(self, partitions: Parts, read_keys: KeyReader) -> DataFrame:
        """Return packets listing each partition's cells with a merged count of at least two."""

        def build_sketch(partition_id: int, partition: pa.Table) -> pa.Table:
            doc_ids, texts = read_part(partition)
            text_indices, hashes = read_keys(texts)
            rows = [
                self._sketch_row(doc_ids[text_indices], hashes, row, partition_id)
                for row in range(DEPTH)
            ]
            return pa.concat_tables(rows)

        sketches = map_groups(partitions.rows, "address", build_sketch, packets.SCHEMA)
        reply_route = packets.Route("u8", partitions.count)
        return packets.request_reply(sketches, self._to_tiles, reply_route, _merge_tile)

    def estimated_repeated(
        self, hashes: np.ndarray, saturated_cells: pa.Table
    ) -> np.ndarray:
        """Return the indices of a partition's keys with an estimated count of at least two."""
        cells = np.append(
            np.sort(packets.receive(saturated_cells, "u8")),
            np.uint64(self._width * DEPTH),
        )
        candidates = np.arange(len(hashes))
        for row in range(DEPTH):
            key_cells = self._cells(hashes[candidates], row)
            # Sort the lookups to improve cache locality between consecutive binary searches.
            order = stable_argsort(key_cells)
            key_cells = key_cells[order]
            candidates = candidates[
                order[cells[np.searchsorted(cells, key_cells)] == key_cells]
            ]
        return np.sort(candidates)

    def _cells(self, hashes: np.ndarray, row: int) -> np.ndarray:
        return mix(hashes, row) % np.uint64(self._width) + np.uint64(row * self._width)

    def _sketch_row(
        self, owners: np.ndarray, hashes: np.ndarray, row: int, partition_id: int
    ) -> pa.Table:
        """Build one row of the local sketch and route its non-zero cells to their tiles.

        Each document counts once per cell, and counters saturate at two. ``owners`` holds the
        document ids and must be sorted in ascending order.
        """
        cells = self._cells(hashes, row)
        order = stable_argsort(cells)
        cells, owners = cells[order], owners[order]
        starts, lengths = find_runs(cells)
        is_shared = owners[starts] < owners[starts + lengths - 1]
        records = packets.make_records(_CELL, index=cells[starts], count=1 + is_shared)
        return self._to_tiles.send(
            records, records["index"] // np.uint64(self._tile), partition_id
        )


def _merge_tile(_: int, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find cells that have a count of two in one partition or appear in multiple partitions."""
    indices = cells["index"].copy()
    is_saturated = cells["count"] >= 2
    order = stable_argsort(indices)
    duplicates = np.flatnonzero(np.diff(indices[order]) == 0)
    is_saturated[order[duplicates]] = is_saturated[order[duplicates + 1]] = True
    return is_saturated, indices[is_saturated]
