"""NumPy helpers for ragged arrays, stored as flat values with offsets delimiting each segment."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def byte_counts(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the occurrences of each of the 256 byte values per segment."""
    num_segments = len(offsets) - 1
    bins = np.repeat(np.arange(num_segments) * 256, np.diff(offsets))
    bins += values
    return np.bincount(bins, minlength=num_segments * 256).reshape(num_segments, 256)


def bit_counts(masks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count how often each bit is set per segment. Each mask is a row of little-endian bytes."""
    bits = _BITS_OF_BYTE.astype(np.float64)
    return np.hstack(
        [byte_counts(column, offsets) @ bits for column in masks.T]
    ).astype(np.int64)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the strings and their offsets."""
    strings = strings.cast(pa.large_binary())
    _, offset_buf, data = strings.buffers()
    offsets = np.frombuffer(offset_buf, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(
    data: np.ndarray | bytes, offsets: np.ndarray, dtype=pa.string()
) -> pa.Array:
    """Split a byte buffer at the offsets into an Arrow string or binary array."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(dtype, len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(column).to_numpy().reshape(len(column), -1)
