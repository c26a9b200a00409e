"""Word-level passage deduplication with a count-min sketch prefilter."""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.repeats.countmin import CountMinSketch
from tillroll.llm.repeats.cutting import SPANS_TYPE, remove_spans, build_span_lists
from tillroll.llm.support import packets
from tillroll.llm.support.arrays import merge_spans, find_runs, span_hashes
from tillroll.llm.support.packets import Route
from tillroll.llm.support.tasks import group_count, map_group_pairs
from tillroll.llm.support.texts import Parts, Words, encode_texts, read_part

WINDOWS_PER_GROUP = 1 << 20

_BYTES_PER_WORD = 6
_WINDOW_DTYPE = np.dtype(
    [("high", "u8"), ("low", "u8"), ("doc_id", "i8"), ("position", "u4")]
)
_SCHEMA = f"doc_id long, n_words long, removed {SPANS_TYPE}, kept binary"


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every window of ``window_words`` words also found in a document with a smaller id.

    The first pass sketches the document frequency of each window. The second groups only the
    likely duplicates by a 128-bit digest of their words and finds each group's smallest document
    id. Each partition shuffles a window for only one document, so common passages cause no skew.

    Returns ``doc_id``, ``n_words``, the ``removed`` spans as word offsets, and the ``kept`` words
    joined by spaces. Windows are matched against the original input. A text shorter than a window
    keeps all its words. Duplicates within a document, or between rows that share an id, are kept.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    parts = Parts.of(encode_texts(docs, id_column, text_column))
    estimated_windows = parts.total_bytes / _BYTES_PER_WORD
    sketch = CountMinSketch(docs.sparkSession, estimated_windows)
    repeated_cells_df = sketch.crowded_cells(parts, partial(_window_keys, window_words))

    request_route = Route(
        _WINDOW_DTYPE,
        group_count(docs.sparkSession, estimated_windows, WINDOWS_PER_GROUP),
    )
    emit_fn = partial(_emit_candidate_windows, window_words, sketch, request_route)
    candidates_df = map_group_pairs(
        parts.rows, repeated_cells_df, "address", emit_fn, packets.SCHEMA
    )
    duplicates_df = packets.request_reply(
        candidates_df, request_route, Route("u4", parts.count), _find_duplicate_windows
    )
    cleaned_df = map_group_pairs(
        parts.rows,
        duplicates_df,
        "address",
        partial(_remove_passages, window_words),
        _SCHEMA,
    )
    return cleaned_df.withColumn("kept", F.col("kept").cast("string"))


def _window_keys(size: int, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    words = Words(texts)
    rows, window_starts = words.windows(size)
    return rows, span_hashes(words.data, *words.spans(window_starts, size))


def _emit_candidate_windows(
    size: int,
    sketch: CountMinSketch,
    route: Route,
    address: int,
    part: pa.Table,
    crowded: pa.Table,
) -> pa.Table:
    ids, texts = read_part(part)
    words = Words(texts)
    rows, window_starts = words.windows(size)
    is_candidate = sketch.estimated_repeated(
        span_hashes(words.data, *words.spans(window_starts, size)), crowded
    )
    digests = np.fromiter(
        map(xxhash.xxh3_128_digest, words.phrases(window_starts[is_candidate], size)),
        "S16",
    )
    high, low = digests.view("u8").reshape(-1, 2).T
    windows = packets.make_records(
        _WINDOW_DTYPE,
        high=high,
        low=low,
        doc_id=ids[rows[is_candidate]],
        position=window_starts[is_candidate],
    )
    is_duplicate, positions = _find_duplicate_windows(address, windows)
    buckets = windows["high"][~is_duplicate] % np.uint64(route.addresses)
    return pa.concat_tables(
        [
            route.send(windows[~is_duplicate], buckets, address),
            packets.settled(positions, address),
        ]
    )


def _find_duplicate_windows(
    _: int, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask and the positions of windows also found in a document with a smaller id."""
    order = np.lexsort([windows["low"], windows["high"]])
    starts, lengths = find_runs(windows["high"][order], windows["low"][order])
    ids = windows["doc_id"][order]
    is_duplicate = np.empty(len(windows), bool)
    is_duplicate[order] = ids > np.repeat(np.minimum.reduceat(ids, starts), lengths)
    return is_duplicate, windows["position"][is_duplicate]


def _remove_passages(size: int, _: int, part: pa.Table, repeats: pa.Table) -> pa.Table:
    ids, texts = read_part(part)
    words = Words(texts)
    window_starts = packets.receive(repeats, "u4").astype(np.int64)
    rows = np.searchsorted(words.bounds, window_starts, "right") - 1
    rows, starts, ends = merge_spans(rows, window_starts, window_starts + size)
    cleaned_texts = remove_spans(
        words.data, words.starts[words.bounds], rows, *words.starts[[starts, ends]]
    )
    return pa.table(
        {
            "doc_id": ids,
            "n_words": words.counts,
            "removed": build_span_lists(words.bounds, rows, starts, ends),
            "kept": pa.array(
                [text.removesuffix(b" ") for text in cleaned_texts], pa.binary()
            ),
        }
    )
