"""NumPy utilities for ragged arrays and hashing, with conversions to and from Arrow.

A ragged array is a flat array of values with `offsets`: row i is values[offsets[i]:offsets[i+1]].
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_PREFIX_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
# Longer slices are rare, so they are hashed individually instead of in more vectorised passes.
_SHORT_SLICE = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset of `data`, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each non-empty slice of `data`."""
    chunks = sliding_uint64_view(data)
    hashes = lengths.astype(np.uint64) * GOLDEN_GAMMA
    hashes = mix64(
        hashes + (chunks[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)])
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_SLICE, 8):
        remaining = lengths[pending] - offset
        chunk = (
            chunks[starts[pending] + offset]
            & _PREFIX_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] + chunk)
        pending = pending[remaining > 8]
    for row in pending:
        hashes[row] = xxhash.xxh3_64_intdigest(
            data[starts[row] : starts[row] + lengths[row]]
        )
    return hashes


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length)."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def reduce_rows(ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Reduce each row of a ragged array with `ufunc`, returning zero for empty rows."""
    non_empty = np.diff(offsets) > 0
    reduced = np.zeros(len(non_empty), values.dtype)
    reduced[non_empty] = ufunc.reduceat(values, offsets[:-1][non_empty])
    return reduced


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def positions_in_run(is_start: np.ndarray) -> np.ndarray:
    """Return each row's zero-based position within its run, given a mask of run starts."""
    indices = np.arange(len(is_start))
    return indices - np.maximum.accumulate(indices * is_start)


def count_pairs(
    rows: np.ndarray, columns: np.ndarray, bits: int
) -> tuple[np.ndarray, ...]:
    """Return sorted distinct (row, column) pairs with counts. Columns must fit in `bits` bits."""
    packed = (rows << bits) | columns
    packed.sort()
    run_starts = np.flatnonzero(is_run_start(packed))
    distinct = packed[run_starts]
    return (
        distinct >> bits,
        distinct & (2**bits - 1),
        np.diff(run_starts, append=len(packed)),
    )


def row_slices(offsets: np.ndarray, max_values: int) -> Iterator[slice]:
    """Split a ragged array into row slices of at most `max_values` values plus one final row."""
    starts = np.flatnonzero(is_run_start(offsets[:-1] // max_values)).tolist()
    return map(slice, starts, [*starts[1:], len(offsets) - 1])


def whole(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def numbers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a numeric or boolean column without nulls to a NumPy array."""
    return whole(column).to_numpy(zero_copy_only=False)


def to_ragged_bytes(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column without nulls."""
    column = whole(column).cast(pa.large_binary())
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_ragged_lists(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a list column without nulls."""
    column = whole(column)
    return numbers(column.flatten()), lengths_to_offsets(
        numbers(column.value_lengths())
    )


def to_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from the raw bytes of each row of a ragged array."""
    byte_offsets = (np.asarray(offsets) * values.itemsize).astype(np.int32)
    data = np.ascontiguousarray(values).reshape(-1).view(np.uint8)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def to_list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.asarray(offsets, np.int32), values)
