"""NumPy and Arrow helpers for executor-side code.

Ragged arrays are stored flat: row ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Approximate amount of text a task processes at a time. Longer texts are not split.
BLOCK_BYTES = 4 * 2**20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to row offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened element, given the row lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each row, returning 0 for empty rows."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros(len(offsets) - 1, dtype)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def runs(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    return (slice(*bounds) for bounds in pairwise(run_offsets(values).tolist()))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    bits = values.astype(np.uint64)
    for shift, factor in (30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB):
        bits ^= bits >> shift
        bits *= factor
    bits ^= bits >> 31
    return bits.view(np.int64)


def combine_hashes(hash_arrays: list[np.ndarray]) -> np.ndarray:
    """Combine equal-length hash arrays element-wise into order-sensitive hashes."""
    factors = splitmix64(np.arange(1, len(hash_arrays) + 1)) | 1
    combined = hash_arrays[0] * factors[0]
    for hashes, factor in zip(hash_arrays[1:], factors[1:]):
        combined += hashes * factor
    return combined


def bytes_of(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string or binary array that has no nulls."""
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``bytes_of``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string."""
    data, offsets = bytes_of(strings)
    positions = concat_ranges(1, np.diff(offsets))
    return splitmix64(row_sums(splitmix64(positions << 8 | data), offsets))


def byte_ngrams(data: np.ndarray, width: int) -> np.ndarray:
    """Encode every n-gram of ``width`` bytes (at most 8) as a big-endian integer."""
    count = max(len(data) - width + 1, 0)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(count, ">u8", padded, strides=1)
    return (words >> (64 - 8 * width)).view(np.int64)


def to_padded_matrix(
    vectors: pa.ListArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Convert numeric lists to matrix rows, zero-padded to ``width``."""
    matrix = np.zeros((len(vectors), width), dtype)
    has_value = np.arange(width) < vectors.value_lengths().to_numpy()[:, None]
    matrix[has_value] = vectors.flatten().to_numpy()
    return matrix


def text_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Return slices that group whole texts into blocks of about ``block_bytes``."""
    # Python workers are reused, and Arrow's pool would otherwise retain memory from earlier batches.
    pa.default_memory_pool().release_unused()
    return runs(bytes_of(texts)[1][:-1] // block_bytes)


def text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks based on the byte size of their ``text`` column."""
    for batch in batches:
        for block in text_slices(batch["text"], block_bytes):
            yield batch[block]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so no group spans batches. Group sizes must be bounded."""
    carryover = []
    for batch in batches:
        batch = pa.concat_batches([*carryover, batch])
        last_group_start = run_offsets(batch[key].to_numpy())[-2]
        if last_group_start:
            yield batch[:last_group_start]
        carryover = [batch[last_group_start:]]
    yield from carryover
