"""Running array code over Arrow batches in bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator
from itertools import pairwise
from operator import length_hint

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

_SLICE_ITEMS = 1 << 20
_SLICE_ROWS = 1024
_ITEMS_PER_ENTRY = 32


def batch_udf(
    compute: Callable[[pa.Array], pa.Array], returns: str
) -> Callable[..., Column]:
    """A column function that gives ``compute`` its texts or lists a few megabytes at a time.

    A single value is never cut, so working memory follows the longest value, not the batch.
    """

    def in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            filled = (
                get_offsets(batch)[:-1] // _SLICE_ITEMS
                + np.arange(len(batch)) // _SLICE_ROWS
            )
            cuts = [0, *(np.flatnonzero(np.diff(filled)) + 1), len(batch)]
            yield from (compute(batch[start:stop]) for start, stop in pairwise(cuts))

    in_slices.__name__ = compute.__name__
    return F.arrow_udf(in_slices, returns)


def get_offsets(values: pa.Array) -> np.ndarray:
    """Where each string, binary value or list starts in its buffer, and where the last one ends."""
    is_large = values.type in (pa.large_string(), pa.large_binary())
    width = np.int64 if is_large or pa.types.is_large_list(values.type) else np.int32
    offsets = np.frombuffer(values.buffers()[1], width, values.offset + len(values) + 1)
    return offsets[values.offset :]


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings end to end, not copied, and the strings' offsets within them."""
    offsets = get_offsets(values)
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """The pieces of ``data`` between consecutive offsets, not copied."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """One list per row of a matrix."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def as_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """One row per list, filled up with zeros to the given width."""
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.zeros((len(lists), width), values.dtype)
    matrix[np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]] = values
    return matrix


class BoundedCache(dict):
    """The results of a function by argument. It starts afresh once it holds ``limit`` of them.

    A long argument counts as many, so that the limit bounds memory whatever the arguments are.

    The function should not be a method of the memo's owner. Python workers are reused, and such a
    cycle would keep the results in memory long after their task has ended.
    """

    def __init__(self, compute: Callable, limit: int = 500_000):
        self._compute = compute
        self._limit = limit
        self._held = 0

    def __missing__(self, key: Hashable):
        if self._held >= self._limit:
            self.clear()
            self._held = 0
        self._held += 1 + length_hint(key) // _ITEMS_PER_ENTRY
        result = self[key] = self._compute(key)
        return result
