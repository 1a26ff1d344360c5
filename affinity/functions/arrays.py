"""Conversions between the Arrow columns a task receives and the numpy arrays it computes on."""

import io
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray

_MAX_PRODUCTS_PER_CHUNK = 1 << 17
_CHUNK_ROWS = 192


def flatten(lists: ArrowColumn) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def list_lengths(lists: ArrowColumn) -> np.ndarray:
    return pc.list_value_length(lists).to_numpy().astype(np.int64)


def to_matrix(vectors: ArrowColumn) -> np.ndarray:
    """One row per vector; all must be of the same length."""
    return (
        flatten(vectors).reshape(len(vectors), -1) if len(vectors) else np.empty((0, 0))
    )


def to_lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Cut ``values`` into consecutive lists of the given lengths."""
    offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
    return pa.ListArray.from_arrays(offsets, values)


def to_vectors(matrix: np.ndarray) -> pa.Array:
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def pack_rows(matrix: np.ndarray, dtype: type) -> pa.Array:
    """Each row as one binary value, which the JVM passes on without going through its numbers."""
    rows = np.ascontiguousarray(matrix, dtype)
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * (rows.shape[1] * rows.itemsize)
    return pa.Array.from_buffers(
        pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(rows)]
    )


def unpack_rows(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """The matrix of one or more rows from ``pack``."""
    size = len(packed[0].as_py())
    rows = packed.cast(pa.binary(size)).combine_chunks()
    return np.frombuffer(rows.buffers()[1].slice(0, len(rows) * size), dtype).reshape(
        len(rows), -1
    )


def serialize_arrays(named: Mapping[str, np.ndarray]) -> bytes:
    """Several arrays as one binary value."""
    packed = io.BytesIO()
    for values in (list(named), *named.values()):
        np.save(packed, values, allow_pickle=False)
    return packed.getvalue()


def unbundle(value: pa.BinaryScalar) -> dict[str, np.ndarray]:
    """The arrays from ``bundle``."""
    packed = pa.BufferReader(value.as_buffer())
    return {
        name: np.lib.format.read_array(packed)
        for name in np.lib.format.read_array(packed).tolist()
    }


def count_prior_duplicates(matrix: np.ndarray) -> np.ndarray:
    """For each row, how many equal rows come before it."""
    rows = np.ascontiguousarray(matrix).view(f"V{matrix[0].nbytes}").ravel()
    order = np.argsort(rows, kind="stable")
    numbers = np.empty(len(rows), np.int64)
    numbers[order] = rank_within_groups(rows[order])
    return numbers


def find_indices(ids: np.ndarray, known_ids: np.ndarray) -> np.ndarray:
    """Where each id stands in ``known_ids``, or -1."""
    found = pc.index_in(pa.array(ids), value_set=pa.array(known_ids))
    return found.fill_null(-1).to_numpy().astype(np.int64)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ``lengths[i]`` numbers from each ``starts[i]`` on, one range after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def rank_within_groups(sorted_keys: np.ndarray) -> np.ndarray:
    """Each element's place, from 0, among the elements with the same key."""
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)


def iter_group_slices(keys: np.ndarray) -> Iterator[slice]:
    """The stretches over which ``keys`` stays the same."""
    edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
    return (slice(start, stop) for start, stop in pairwise(edges) if start < stop)


def rebatch(
    batches: Iterable[pa.RecordBatch],
    size: int,
    weigh: Callable[[pa.RecordBatch], np.ndarray] | None = None,
) -> Iterator[pa.Table]:
    """The same rows in tables of about ``size`` rows, or weight, however they were batched before."""
    held, number, seen = [], 0, 0
    for batch in batches:
        weights = weigh(batch) if weigh else np.ones(len(batch), np.int64)
        numbers = (seen + np.cumsum(weights) - weights) // size
        seen += weights.sum()
        for run in iter_group_slices(numbers):
            if numbers[run.start] != number:
                yield pa.Table.from_batches(held)
                held, number = [], numbers[run.start]
            held.append(batch[run])
    if held:
        yield pa.Table.from_batches(held)


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; zero rows stay zero."""
    lengths = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(lengths > 0, lengths, 1.0)


def row_dots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)


def max_dot_products(
    matrix: np.ndarray, rows: np.ndarray, others: np.ndarray
) -> np.ndarray:
    """For one or more ``rows`` of a matrix, the greatest dot product with any of the ``others``."""
    # Short vectors are multiplied faster in small contiguous panels than in one large product.
    panels = np.append(rows, rows[:1].repeat(-len(rows) % _CHUNK_ROWS)).reshape(
        -1, _CHUNK_ROWS
    )
    step = max(_MAX_PRODUCTS_PER_CHUNK // (len(others) * _CHUNK_ROWS), 1)
    parts = (
        matrix.take(panels[start : start + step], axis=0)
        for start in range(0, len(panels), step)
    )
    return np.concatenate(
        [(others @ part.mT.copy()).max(axis=1) for part in parts]
    ).ravel()[: len(rows)]
