"""NumPy helpers for vectorised processing of document batches within a task."""

import numpy as np
import pyarrow as pa

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_bucket(values: np.ndarray, bits: int) -> np.ndarray:
    """Map unsigned 64-bit values to ``2 ** bits`` buckets using Fibonacci hashing."""
    return ((values * GOLDEN_RATIO) >> np.uint64(64 - bits)).view(np.int64)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Much faster than ``np.unique`` for integers."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


class Segments:
    """Offsets dividing a flat array into contiguous, possibly empty segments, such as documents."""

    def __init__(self, sizes: np.ndarray):
        self.sizes = np.asarray(sizes, dtype=np.int64)
        self.bounds = np.concatenate([[0], np.cumsum(self.sizes)])

    @classmethod
    def unpack(
        cls, list_array: pa.Array | pa.ChunkedArray
    ) -> tuple["Segments", np.ndarray]:
        """Return the segments and flattened values of an Arrow list column without nulls."""
        if isinstance(list_array, pa.ChunkedArray):
            list_array = list_array.combine_chunks()
        return (
            cls(list_array.value_lengths().to_numpy()),
            list_array.flatten().to_numpy(),
        )

    def __len__(self) -> int:
        return len(self.sizes)

    def owners(self) -> np.ndarray:
        """Return the segment index of each element."""
        return self.spread(np.arange(len(self)))

    def places(self) -> np.ndarray:
        """Return each element's zero-based position within its segment."""
        return np.arange(self.bounds[-1]) - self.spread(self.bounds[:-1])

    def ranges(self, starts: np.ndarray) -> np.ndarray:
        """Return the concatenation of ``arange(start, start + size)`` for each segment."""
        return np.arange(self.bounds[-1]) + self.spread(starts - self.bounds[:-1])

    def spread(self, segment_values: np.ndarray) -> np.ndarray:
        """Repeat each segment's value once per element, along the last axis."""
        return np.repeat(segment_values, self.sizes, axis=-1)

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce each segment along the last axis, returning 0 for empty segments."""
        non_empty = self.sizes > 0
        reduced = ufunc.reduceat(values, self.bounds[:-1][non_empty], axis=-1)
        result = np.zeros((*values.shape[:-1], len(self)), dtype=reduced.dtype)
        result[..., non_empty] = reduced
        return result

    def sum(self, values: np.ndarray) -> np.ndarray:
        """Sum each segment along the last axis."""
        return self.reduce(np.add, values)

    def select(self, indexer: np.ndarray) -> tuple["Segments", np.ndarray]:
        """Return the selected segments and the indices of their elements in the flat array."""
        selection = Segments(self.sizes[indexer])
        return selection, selection.ranges(self.bounds[:-1][indexer])

    def split(self, values: np.ndarray) -> list[np.ndarray]:
        """Split ``values`` into one view per segment."""
        bounds = self.bounds.tolist()
        return [values[start:end] for start, end in zip(bounds, bounds[1:])]

    def pack(self, values: np.ndarray | pa.Array) -> pa.ListArray:
        """Build an Arrow list column with one list per segment."""
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), values)
