"""Removing spans from texts stored contiguously in a single buffer."""

import numpy as np
import pyarrow as pa

SPANS_TYPE = "array<struct<start: long, end: long>>"


def remove_spans(
    data: bytes,
    bounds: np.ndarray,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> list[bytes]:
    """Return each text with the given spans removed. Spans must be ascending and disjoint."""
    cursors = bounds[:-1].tolist()
    segments_by_row: list[list[bytes]] = [[] for _ in cursors]
    for row, start, end in zip(rows.tolist(), starts.tolist(), ends.tolist()):
        segments_by_row[row].append(data[cursors[row] : start])
        cursors[row] = end
    return [
        b"".join([*segments, data[cursor:end]])
        for segments, cursor, end in zip(segments_by_row, cursors, bounds[1:])
    ]


def build_span_lists(
    bounds: np.ndarray, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return a list of spans per text, with offsets relative to the start of that text."""
    text_starts = bounds[rows]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    list_offsets = np.searchsorted(rows, np.arange(len(bounds)))
    return pa.ListArray.from_arrays(list_offsets.astype(np.int32), spans)
