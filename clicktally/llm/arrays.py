"""NumPy and Arrow helpers for executor-side code."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Sized so that the arrays built from one chunk of text fit in the CPU cache.
_CHUNK_BYTES = 1 << 19
_ROWS_PER_BATCH = 1_024

Batches = Iterable[pa.RecordBatch]


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def counts_to_offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)`` into one array."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive elements that are equal in all ``keys``."""
    is_run_start = np.ones(len(keys[0]), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield contiguous slices whose total size exceeds ``limit`` by at most one item."""
    for start, length in zip(*find_runs(counts_to_offsets(sizes)[:-1] // limit)):
        yield slice(int(start), int(start + length))


def iter_chunks(batches: Batches, column: str = "text") -> Batches:
    """Split batches at row boundaries so that a task's working memory does not depend on the session's batch size."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch[column]).to_numpy() + 256, _CHUNK_BYTES
        ):
            yield batch[row_slice]


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Group consecutive ``values`` into an Arrow list array with lengths given by ``counts``."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def to_binary_array(values: np.ndarray, counts: np.ndarray) -> pa.BinaryArray:
    """Pack consecutive ``values`` into an Arrow binary array, with ``counts[i]`` values in element ``i``."""
    offsets = pa.array(counts_to_offsets(counts) * values.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(counts),
        [None, offsets.buffers()[1], pa.py_buffer(values.tobytes())],
    )


def from_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype | type | str
) -> np.ndarray:
    """Unpack a column built by ``to_binary_array`` into a single NumPy array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def batched(items: Iterable, batch_size: int) -> Iterator[list]:
    """Yield consecutive ``items`` in lists of at most ``batch_size``."""
    iterator = iter(items)
    while batch := list(islice(iterator, batch_size)):
        yield batch


def make_arrow_mapper(
    generate_rows: Callable[[Batches], Iterable[tuple]], schema: str
) -> Callable[[Batches], Batches]:
    """Wrap a function that yields tuples matching a DDL ``schema`` for use with ``mapInArrow``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Batches) -> Batches:
        for rows in batched(generate_rows(batches), _ROWS_PER_BATCH):
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    return map_batches
