"""Helpers for processing text in Spark tasks as flat NumPy arrays, in slices of bounded size.

A ragged array is stored as flat `values` plus `offsets`: row i is `values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20

SliceFunction = Callable[[pa.Array], pa.Array]


def map_bytes(
    function: SliceFunction,
    values: Column,
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `function` to a non-null string or binary column in slices of about `slice_bytes`.

    Values are never split. Only this column is sent to Python, and working memory scales with
    the slice size or the longest single value.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            release_freed_memory()
            for row_slice in bounded_slices(byte_lengths(batch), slice_bytes):
                yield function(batch[row_slice])
        release_freed_memory()

    return F.arrow_udf(apply, result_type)(values)


def map_texts(
    function: SliceFunction,
    text: Column,
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `map_bytes` to a text column, treating null as empty and replacing invalid UTF-8 with U+FFFD."""
    return map_bytes(
        function,
        F.make_valid_utf8(F.coalesce(text, F.lit(""))),
        result_type,
        slice_bytes,
    )


def release_freed_memory() -> None:
    """Release memory freed by Arrow and NumPy to the operating system.

    They use separate allocators, and both retain freed pages. Spark reuses workers across tasks, so
    memory that one operator leaves in one allocator would add to the next operator's peak in the other.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most `limit`. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the length in bytes of each string or binary value."""
    return pc.binary_length(values).to_numpy()


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array with the given row lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each row of a ragged array. Empty rows sum to zero."""
    non_empty = offsets[:-1] < offsets[1:]
    sums = np.zeros((len(non_empty), *values.shape[1:]), dtype or values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the first element and wherever any column changes value."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert strings or binary values to a ragged array of bytes without copying the data."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert strings to a ragged array of code points."""
    joined = str(flatten_bytes(texts)[0], "utf-8")
    return np.frombuffer(joined.encode("utf-32-le"), "<i4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert Arrow lists of numbers to a ragged array."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def code_points_to_text(code_points: np.ndarray) -> str:
    """Convert code points to a string."""
    return code_points.astype("<i4").tobytes().decode("utf-32-le")


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array of bytes to an Arrow binary array."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length columns into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_rows(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each row in a ragged array of bytes or code points."""
    positions = np.arange(1, len(values) + 1) - np.repeat(
        offsets[:-1], np.diff(offsets)
    )
    return row_sums(mix64((positions << 32 | values).view(np.uint64)), offsets)


class CachedCharacterMap:
    """Maps characters to non-negative integers, calling `function` once per distinct character."""

    def __init__(self, function: Callable[[str], int]):
        self._function = function
        self._table = np.full(1, -1, np.int32)

    def __call__(self, code_points: np.ndarray) -> np.ndarray:
        pad_width = int(code_points.max(initial=0)) + 1 - len(self._table)
        self._table = np.pad(self._table, (0, max(pad_width, 0)), constant_values=-1)
        mapped = self._table.take(code_points)
        cache_misses = np.unique(code_points[mapped < 0])
        self._table[cache_misses] = [
            self._function(chr(code_point)) for code_point in cache_misses.tolist()
        ]
        return self._table.take(code_points) if len(cache_misses) else mapped
