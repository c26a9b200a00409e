"""Exact byte-level substring deduplication with a distributed suffix array.

Sorting suffixes costs far more than scanning text, so a lossless prefilter runs first. A *window*
(a substring of the minimum length) can only be duplicated if its *anchor* is. The anchor is the
window's minimizer: the smallest hash among its shorter substrings. Runs of candidate windows are
split into *segments* by content-defined chunking, and identical segments are deduplicated, keeping
the smallest document id as the *owner*. A second prefilter with longer anchors trims each segment
to the region it may share with a different segment, and only those regions are sorted.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.repeats import difference_cover, range_sort
from tillroll.llm.repeats.countmin import CountMinSketch
from tillroll.llm.repeats.cutting import SPANS_TYPE, remove_spans, build_span_lists
from tillroll.llm.support import packets
from tillroll.llm.support.arrays import (
    GOLDEN_RATIO,
    offsets_from_sizes,
    merge_spans,
    mix,
    concat_ranges,
    find_runs,
    sliding_view,
)
from tillroll.llm.support.scratch import discard, store, store_by_address
from tillroll.llm.support.tasks import group_count, map_group_pairs, map_groups
from tillroll.llm.support.texts import Parts, encode_texts, read_part
from tillroll.operators.skew import skew_join

BLOCK_BYTES = 2 << 20

_ANCHORS_PER_SEGMENT = 5
_STEP_BYTES = 1 << 15
_SEGMENTS_SCHEMA = "address long, row long, doc_id long, start long, length long, digest binary, text binary"
_TRIMMED_SCHEMA = "digest binary, owner long, skipped long, length long, content binary"
_REPEATED_SPANS_SCHEMA = f"digest binary, owner long, spans {SPANS_TYPE}"
_SCHEMA = f"doc_id long, n_bytes long, removed {SPANS_TYPE}, kept binary"


def remove_repeated_strings(
    docs: DataFrame,
    min_bytes: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes also found in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, the ``removed`` spans as UTF-8 byte offsets, and the ``kept``
    bytes, which may begin or end inside a character. Substrings are matched against the original
    input and never cross document boundaries. A text shorter than ``min_bytes`` is unchanged.
    Duplicates within a document, or between rows that share an id, are kept.
    """
    if min_bytes < 1:
        raise ValueError("a string needs at least one byte")
    parts = Parts.of(encode_texts(docs, id_column, text_column)).stored()
    coarse_selector = _AnchorSelector(min_bytes, min_bytes // 2)
    split_fn = partial(_split_segments, min_bytes)
    segments_df = store(
        "segments", _map_shared_runs(parts, coarse_selector, split_fn, _SEGMENTS_SCHEMA)
    )
    distinct_df = segments_df.groupBy("text").agg(F.min("doc_id").alias("doc_id"))
    distinct_df = store("distinct-segments", distinct_df)

    trim_fn = partial(_trim_segments, min_bytes)
    fine_selector = _AnchorSelector(min_bytes, min_bytes * 4 // 5)
    trimmed_df = _map_shared_runs(
        Parts.of(distinct_df), fine_selector, trim_fn, _TRIMMED_SCHEMA
    )
    stored_trimmed_df = store("trimmed-segments", trimmed_df)
    discard(distinct_df)

    full_span = F.array(F.struct(F.lit(0), "length")).cast(SPANS_TYPE)
    removals_df = skew_join(
        segments_df, _repeated_spans(stored_trimmed_df, min_bytes), "digest"
    ).select(
        "address",
        "row",
        F.col("start").alias("origin"),
        F.inline(
            F.when(F.col("doc_id") > F.col("owner"), full_span).otherwise(
                F.col("spans")
            )
        ),
    )
    return map_group_pairs(parts.rows, removals_df, "address", _remove_spans, _SCHEMA)


def _repeated_spans(segments_df: DataFrame, size: int) -> DataFrame:
    """Return each segment's spans of windows also found in a segment with a smaller owner id."""
    num_segments, total_bytes = (
        segments_df.dropna().agg(F.count("*"), F.zeroifnull(F.sum("length"))).first()
    )
    num_blocks = group_count(segments_df.sparkSession, total_bytes, BLOCK_BYTES)
    block_address = F.pmod(F.xxhash64("digest"), F.lit(num_blocks))
    bucketed_df = segments_df.withColumn(
        "address", F.when(F.isnotnull("content"), block_address)
    )
    concat_fn = partial(_concatenate_segments, size)
    blocks_df = map_groups(
        bucketed_df.dropna(), "address", concat_fn, difference_cover.SCHEMA
    )
    blocks_df = store_by_address("blocks", blocks_df, num_blocks)
    layout_df = store("layout", bucketed_df.drop("content"))
    discard(segments_df)

    level = difference_cover.RecursionLevel(
        1, size, total_bytes, total_bytes - num_segments * (size - 1)
    )
    duplicates_df = difference_cover.sort_suffixes(
        blocks_df, level, range_sort.later_prefixes
    )
    spans_df = map_group_pairs(
        layout_df.dropna(),
        duplicates_df,
        "address",
        partial(_spans, size),
        _REPEATED_SPANS_SCHEMA,
    )
    unshared_df = layout_df.filter(F.isnull("address")).select("digest", "owner")
    result_df = store(
        "verdicts", spans_df.unionByName(unshared_df, allowMissingColumns=True)
    )
    discard(layout_df, duplicates_df)
    return result_df


class _AnchorRuns(NamedTuple):
    """Runs of window starts that share an anchor, with their text's row index in its partition."""

    rows: np.ndarray
    anchors: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


@dataclass(frozen=True)
class _AnchorSelector:
    """Select each ``size``-byte window's minimizer over n-grams of about ``gram`` bytes."""

    size: int
    gram: int

    @property
    def density(self) -> float:
        """The expected number of anchor changes per byte."""
        return 2 / (self._choices + 1)

    def keys(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return self.runs(texts)[:2]

    def runs(self, texts: list[bytes]) -> _AnchorRuns:
        data = b"".join(texts)
        bounds = offsets_from_sizes([len(text) for text in texts])
        run_bounds = [np.empty(0, np.int64)]
        anchors = [np.empty(0, np.uint64)]
        for offset in range(0, len(data) - self.size + 1, _STEP_BYTES):
            minima = self._minima(data[offset : offset + _STEP_BYTES + self.size - 1])
            starts, _ = find_runs(minima)
            run_bounds.append(offset + starts)
            anchors.append(minima[starts])
        run_bounds = np.concatenate([*run_bounds, [len(data)]])
        anchors = np.concatenate(anchors)

        # Runs were computed on the concatenated texts, so clip them to each text they overlap.
        text_starts = bounds[:-1]
        limits = bounds[1:] - self.size + 1
        first_runs = np.searchsorted(run_bounds, text_starts, "right") - 1
        run_counts = np.where(
            text_starts < limits, np.searchsorted(run_bounds, limits) - first_runs, 0
        )
        rows = np.repeat(np.arange(len(texts)), run_counts)
        run_indices = concat_ranges(first_runs, run_counts)
        starts = np.maximum(run_bounds[run_indices], text_starts[rows])
        return _AnchorRuns(
            rows,
            mix(anchors[run_indices]),
            starts,
            np.minimum(run_bounds[run_indices + 1], limits[rows]),
        )

    @property
    def _offsets(self) -> range:
        unit_bytes = 8 if self.gram >= 8 else 1
        return range(0, max(1, self.gram - unit_bytes + 1), unit_bytes)

    @property
    def _choices(self) -> int:
        return self.size - self._offsets[-1] - self._offsets.step + 1

    def _minima(self, data: bytes) -> np.ndarray:
        units = sliding_view(data, f"<u{self._offsets.step}").astype(np.uint64)
        hashes = np.zeros(len(units) - self._offsets[-1], np.uint64)
        for offset in self._offsets:
            hashes ^= hashes >> np.uint64(32)
            hashes += units[offset : offset + len(hashes)]
            hashes *= np.uint64(GOLDEN_RATIO)
        window_width = 1
        while shift := min(window_width, self._choices - window_width):
            hashes = np.minimum(hashes[:-shift], hashes[shift:])
            window_width += shift
        return hashes


def _map_shared_runs(
    parts: Parts,
    selector: _AnchorSelector,
    map_fn: Callable[[int, np.ndarray, list[bytes], _AnchorRuns], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``map_fn`` to each partition's address, ids, texts and candidate duplicate runs."""
    sketch = CountMinSketch(
        parts.rows.sparkSession, parts.total_bytes * selector.density
    )

    def process_partition(
        address: int, part: pa.Table, repeated_cells: pa.Table
    ) -> pa.Table:
        ids, texts = read_part(part)
        runs = selector.runs(texts)
        is_candidate = sketch.estimated_repeated(runs.anchors, repeated_cells)
        return map_fn(
            address, ids, texts, _AnchorRuns(*(column[is_candidate] for column in runs))
        )

    repeated_cells_df = sketch.crowded_cells(parts, selector.keys)
    return map_group_pairs(
        parts.rows, repeated_cells_df, "address", process_partition, schema
    )


def _split_segments(
    size: int, address: int, ids: np.ndarray, texts: list[bytes], shared: _AnchorRuns
) -> pa.Table:
    rows, anchors, starts, ends = shared
    is_segment_start = anchors % np.uint64(_ANCHORS_PER_SEGMENT) == 0
    is_segment_start[1:] |= starts[1:] != ends[:-1]
    # Periodic text may have no boundary anchor, so also split long texts at fixed intervals.
    text_starts = offsets_from_sizes([len(text) for text in texts])[rows]
    is_segment_start[find_runs(rows, (starts - text_starts) // _STEP_BYTES)[0]] = True

    data, rows, starts = (
        b"".join(texts),
        rows[is_segment_start],
        starts[is_segment_start],
    )
    ends = ends[np.roll(is_segment_start, -1)] + size - 1
    contents = [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    return pa.table(
        {
            "address": np.full(len(rows), address),
            "row": rows,
            "doc_id": ids[rows],
            "start": starts,
            "length": ends - starts,
            "digest": _digests(contents),
            "text": pa.array(contents, pa.binary()),
        }
    )


def _trim_segments(
    size: int, _: int, ids: np.ndarray, texts: list[bytes], shared: _AnchorRuns
) -> pa.Table:
    """Trim each segment to the span from its first candidate window to its last.

    ``content`` is null for segments with no candidate windows.
    """
    first_runs, run_counts = find_runs(shared.rows)
    rows = shared.rows[first_runs]
    bounds = offsets_from_sizes([len(text) for text in texts])
    trim_offsets, lengths = np.zeros((2, len(texts)), np.int64)
    trim_offsets[rows] = shared.starts[first_runs] - bounds[rows]
    lengths[rows] = (
        shared.ends[first_runs + run_counts - 1] + size - 1 - shared.starts[first_runs]
    )
    slices = zip(texts, trim_offsets.tolist(), lengths.tolist())
    contents = [text[start : start + length] or None for text, start, length in slices]
    return pa.table(
        {
            "digest": _digests(texts),
            "owner": ids,
            "skipped": trim_offsets,
            "length": lengths,
            "content": pa.array(contents, pa.binary()),
        }
    )


def _digests(segments: list[bytes]) -> pa.Array:
    return pa.array(map(xxhash.xxh3_128_digest, segments), pa.binary())


def _concatenate_segments(size: int, address: int, segments: pa.Table) -> pa.Table:
    """Concatenate segments into one block, recording the start and owner of every full window."""
    segments = segments.sort_by("digest")
    bounds = offsets_from_sizes(segments["length"].to_numpy())
    window_counts = np.diff(bounds) - size + 1
    is_window_start = np.zeros(bounds[-1], bool)
    is_window_start[concat_ranges(bounds[:-1], window_counts)] = True
    return difference_cover.block_to_row(
        {
            "address": address,
            "symbols": b"".join(segments["content"].to_pylist()),
            "starts": np.packbits(is_window_start).tobytes(),
            "owners": packets.pack(
                np.stack([segments["owner"].to_numpy(), window_counts])
            ),
        }
    )


def _spans(size: int, _: int, segments: pa.Table, later: pa.Table) -> pa.Table:
    segments = segments.sort_by("digest")
    bounds = offsets_from_sizes(segments["length"].to_numpy())
    is_duplicate = np.zeros(bounds[-1] + 1, np.int8)
    is_duplicate[packets.receive(later, "u4")] = 1
    rows = np.repeat(np.arange(len(bounds)), np.diff(bounds, append=len(is_duplicate)))
    starts, lengths = find_runs(rows, is_duplicate)
    starts, lengths = (
        starts[is_duplicate[starts] == 1],
        lengths[is_duplicate[starts] == 1],
    )
    rows = rows[starts]
    starts += segments["skipped"].to_numpy()[rows]
    spans = build_span_lists(bounds, rows, starts, starts + lengths + size - 1)
    return pa.table(
        {"digest": segments["digest"], "owner": segments["owner"], "spans": spans}
    )


def _remove_spans(_: int, part: pa.Table, removals: pa.Table) -> pa.Table:
    ids, texts = read_part(part)
    bounds = offsets_from_sizes([len(text) for text in texts])
    rows, segment_offsets, starts, ends = (
        removals[column].to_numpy() for column in ("row", "origin", "start", "end")
    )
    spans = merge_spans(rows, segment_offsets + starts, segment_offsets + ends)
    return pa.table(
        {
            "doc_id": ids,
            "n_bytes": np.diff(bounds),
            "removed": build_span_lists(bounds, *spans),
            "kept": pa.array(
                remove_spans(b"".join(texts), bounds, *spans), pa.binary()
            ),
        }
    )
