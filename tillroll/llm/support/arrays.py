"""NumPy utilities for run detection, variable-length ranges and hashing."""

import numpy as np

# The multipliers and shifts of the SplitMix64 finaliser, and its increment.
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))
_MIX_LAST_SHIFT = 31
GOLDEN_RATIO = 0x9E3779B97F4A7C15

_SPAN_BATCH_SIZE = 1 << 15


def offsets_from_sizes(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of contiguous items of the given sizes, plus the end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def max_bit_length(values: np.ndarray) -> int:
    """Return the bit length of the largest value in an unsigned integer array."""
    return int(values.max(initial=0)).bit_length()


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort uint64 keys, preserving the input order of ties.

    Sorting values is several times faster than an argsort, so each index is packed into the low
    bits of its key. Keys too wide to fit an index are sorted in two passes, low bits first.
    """
    index_bits = len(keys).bit_length()

    def argsort_low_bits(values: np.ndarray) -> np.ndarray:
        packed = values << np.uint64(index_bits)
        packed |= np.arange(len(values), dtype=np.uint64)
        packed.sort()
        packed &= np.uint64(2**index_bits - 1)
        return packed.view(np.int64)

    order = argsort_low_bits(keys)
    if max_bit_length(keys) + index_bits > 64:
        order = order[argsort_low_bits(keys[order] >> np.uint64(64 - index_bits))]
    return order


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = offsets_from_sizes(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def merge_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping spans per row. Offsets must be global, not row-relative."""
    order = np.argsort(starts)
    rows = rows[order]
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(rows), bool)
    is_new_span[1:] = (starts[1:] > max_ends[:-1]) | (rows[1:] != rows[:-1])
    return rows[is_new_span], starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to uint64 values."""
    values = values + np.uint64((seed + 1) * GOLDEN_RATIO % 2**64)
    for shift, multiplier in _MIX_STEPS:
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(_MIX_LAST_SHIFT))


def span_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit polynomial hash per span of ``data``. Spans must be in ascending order."""
    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(starts), _SPAN_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SPAN_BATCH_SIZE)
        offset = starts[batch_start]
        size = ends[batch].max() - starts[batch_start]
        powers = np.cumprod(np.full(size + 1, GOLDEN_RATIO, np.uint64))
        prefix_sums = np.zeros(size + 1, np.uint64)
        np.cumsum(
            powers[:size] * np.frombuffer(data, np.uint8, size, offset),
            out=prefix_sums[1:],
        )
        left = starts[batch] - offset
        right = ends[batch] - offset
        inverse_power = np.uint64(pow(GOLDEN_RATIO, -int(size), 2**64))
        hashes[batch] = (
            (prefix_sums[right] - prefix_sums[left])
            * powers[size - left]
            * inverse_power
        )
    return mix(hashes)


def sliding_view(data: bytes, dtype: str) -> np.ndarray:
    """Return a view of ``data`` where element ``i`` is the ``dtype`` value at byte offset ``i``."""
    return np.ndarray(
        max(0, len(data) - np.dtype(dtype).itemsize + 1), dtype, data, strides=(1,)
    )
