"""NumPy helpers for ragged arrays, stored as a flat array of values and an array of list offsets."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT, _FIRST_FACTOR, _SECOND_FACTOR = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_VALUES_IN_CACHE = 8192


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_list_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of unsigned 64-bit values."""
    iter_flags = ["external_loop", "buffered", "zerosize_ok"]
    with np.nditer(
        [left, right, None], iter_flags, order="C", buffersize=_VALUES_IN_CACHE
    ) as chunks:
        for left_chunk, right_chunk, hashes in chunks:
            np.add(left_chunk, np.uint64(1), out=hashes)
            hashes *= _INCREMENT
            hashes += right_chunk
            hashes ^= hashes >> np.uint64(30)
            hashes *= _FIRST_FACTOR
            hashes ^= hashes >> np.uint64(27)
            hashes *= _SECOND_FACTOR
            hashes ^= hashes >> np.uint64(31)
        return chunks.operands[2]


def hash_ranges(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return an order-sensitive 64-bit hash of each non-empty slice `values[start:start + length]`."""
    positions = concat_ranges(0, lengths)
    element_hashes = hash_pairs(
        positions.view(np.uint64), values[positions + np.repeat(starts, lengths)]
    )
    return np.add.reduceat(element_hashes, lengths_to_offsets(lengths)[:-1])


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return a stable `argsort` of uniformly distributed unsigned values.

    NumPy's `sort` is much faster than `argsort`, so the indices are packed into the low bits of the hashes. The
    second sort then runs on nearly sorted input and takes a single pass.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    indices = packed.view(np.int64)
    return indices.take(np.argsort(hashes.take(indices), kind="stable"))


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each list into one binary value, which is much cheaper for Spark to transfer than rows or arrays."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets.buffers()[1], data_buffer]
    )


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into values and offsets. Nulls are treated as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()
    if len(column) == 0:
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, byte_offsets, data_buffer = column.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(column) + 1, column.offset * 8
    )
    values = np.frombuffer(data_buffer, np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize
