"""NumPy and Arrow helpers for work inside a task.

A ragged array is a flat array with `offsets`: row `i` runs from `offsets[i]` to `offsets[i + 1]`.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in slices of about this size, so that temporary arrays fit the CPU's cache.
SLICE_BYTES = 256 * 1024
MAX_TALLIED_KEYS = 1_500_000


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """The row of each element of a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of every range `[start, start + length)`, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(ordered: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal values."""
    is_edge = np.ones(len(ordered) + 1, bool)
    is_edge[1:-1] = ordered[1:] != ordered[:-1]
    return np.flatnonzero(is_edge)


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive rows whose sizes, without that of the last, add up to less than `limit`."""
    return (
        slice(*bounds)
        for bounds in pairwise(
            find_run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist()
        )
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows into slices whose `column` holds about `limit` bytes."""
    for batch in batches:
        for rows in chunk_by_size(pc.binary_length(batch[column]).to_numpy(), limit):
            yield batch[rows]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one, with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def to_ragged_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a string or binary array without nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_ragged_values(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets of a list array. A null list is an empty one."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Each row of a ragged array as its raw bytes."""
    ends = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, ends, data])


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For each byte, the eight bytes that start there as a little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def count_keys(chunks: Iterable[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Count integer keys in bounded memory. A key can come in several of the `(keys, counts)`."""
    pending, size = [], 0
    for chunk in chunks:
        pending.append(np.unique(chunk, return_counts=True))
        size += len(pending[-1][0])
        if size > MAX_TALLIED_KEYS:
            pending = [_merge_counts(pending)]
            size = len(pending[0][0])
            if size > MAX_TALLIED_KEYS // 2:
                yield pending.pop()
                size = 0
    if size:
        yield _merge_counts(pending)


def _merge_counts(
    tallies: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*tallies))
    order = np.argsort(keys, kind="stable")
    firsts = find_run_offsets(keys[order])[:-1]
    return keys[order[firsts]], np.add.reduceat(counts[order], firsts)


def union_components(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Each node's least connected node, once the edges `(a, b)` are added to the forest `root`."""
    root = root.copy()
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return root
