"""NumPy ragged array and hashing utilities for vectorized processing of document batches.

A ragged array is a flat ``values`` array plus ``offsets``: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row. Empty rows sum to 0."""
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    sums = np.zeros(
        len(offsets) - 1,
        {"f": np.float64, "u": np.uint64}.get(values.dtype.kind, np.int64),
    )
    sums[nonempty_rows] = np.add.reduceat(
        values[: offsets[-1]], offsets[nonempty_rows], dtype=sums.dtype
    )
    return sums


def scatter_add_rows(rows: np.ndarray, index: np.ndarray, size: int) -> np.ndarray:
    """Scatter-add ``rows`` at ``index`` into a zero matrix with ``size`` rows."""
    sums = np.zeros((size, rows.shape[1]), rows.dtype)
    width = rows.shape[1]
    np.add.at(
        sums.reshape(-1),
        (index[:, None] * width + np.arange(width)).ravel(),
        rows.ravel(),
    )
    return sums


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever any of ``keys`` differs from its previous element."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal ``keys``."""
    return np.append(np.flatnonzero(run_start_mask(*keys)), len(keys[0]))


def duplicate_run_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that belong to runs longer than one."""
    return ~(is_run_start & np.roll(is_run_start, -1))


def broadcast_row_min(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Broadcast each row's minimum to all of its elements. Rows must be non-empty."""
    return np.repeat(np.minimum.reduceat(values, offsets[:-1]), np.diff(offsets))


def distinct_by_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's distinct values in ascending order, their counts within the row, and the new offsets."""
    sorted_values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        sorted_values[start:end].sort()
    run_bounds = run_offsets(row_indices(offsets), sorted_values)
    return (
        sorted_values[run_bounds[:-1]],
        np.diff(run_bounds),
        np.searchsorted(run_bounds, offsets),
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them sorted by start."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > max_ends[:-1]
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


def spans_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside any of the half-open spans."""
    boundaries = np.column_stack(merge_spans(starts, ends)).ravel()
    return np.repeat(
        np.arange(len(boundaries) + 1) % 2 == 1,
        np.diff(boundaries, prepend=0, append=size),
    )


def gather_padded(
    values: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    width: int,
    fill_value,
    step: int = 1,
) -> np.ndarray:
    """Gather forward or backward slices of ``values`` into the rows of a matrix, padded with ``fill_value``."""
    columns = np.arange(width)
    return np.where(
        columns < lengths[:, None],
        values.take(starts[:, None] + step * columns, mode="clip"),
        fill_value,
    )


def find(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_keys``, or -1 if absent. ``sorted_keys`` must be non-empty."""
    indices = np.searchsorted(sorted_keys, values)
    return np.where(sorted_keys.take(indices, mode="clip") == values, indices, -1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def sliding_int64(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """Read the eight bytes starting at each position as one integer, zero-padding past the end."""
    return np.ndarray(
        len(data) + 1,
        dtype,
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ``data[start:end]``, reading it in eight-byte chunks."""
    lengths = ends - starts
    chunks = sliding_int64(data)
    hashes = (
        mix64(chunks[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) >> 3
    span_ids = np.repeat(long_spans, tail_counts)
    byte_offsets = concat_ranges(np.ones_like(tail_counts), tail_counts) << 3
    tail_chunks = (
        chunks[starts[span_ids] + byte_offsets]
        & _PREFIX_BYTE_MASKS[np.minimum(lengths[span_ids] - byte_offsets, 8)]
    )
    hashes[long_spans] += segment_sum(
        mix64(tail_chunks + byte_offsets.astype(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_offsets(tail_counts),
    )
    return mix64(hashes)


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window of ``width`` unsigned values, in about log2(width) passes."""
    if width == 1 or len(values) < width:
        return values[: max(len(values) - width + 1, 0)]
    modulus = 1 << 8 * values.itemsize
    half_width = width // 2
    half_hashes = hash_windows(values, half_width)
    hashes = (
        half_hashes[:-half_width] * pow(GOLDEN_RATIO_64, half_width, modulus)
        + half_hashes[half_width:]
    )
    return (
        hashes[:-1] * (GOLDEN_RATIO_64 % modulus) + values[width - 1 :]
        if width % 2
        else hashes
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def from_list_array(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow list array. Null lists become empty rows."""
    lengths = column.value_lengths().fill_null(0).to_numpy()
    return column.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Wrap a ragged byte array as an Arrow binary array without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array. Nulls become empty rows."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
