"""Vectorized processing of text batches within a task, using flat NumPy arrays."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Limit the text per kernel call, since kernels need dozens of bytes of memory per input byte.
SLICE_BYTES = 2**20


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which list `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of each value's parent list."""
        return np.repeat(np.arange(len(self)), self.sizes())

    def positions(self) -> np.ndarray:
        """Return each value's position within its list."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.sizes())

    def starts(self) -> np.ndarray:
        """Return the start offsets of the non-empty lists."""
        return self.offsets[:-1][self.sizes() > 0]

    def with_values(self, values: np.ndarray) -> "Ragged":
        return Ragged(values, self.offsets)

    def keep(self, mask: np.ndarray) -> "Ragged":
        """Filter each list to the values where `mask` is true."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, list_indices: np.ndarray) -> "Ragged":
        """Return the lists at `list_indices`, in the given order."""
        sizes = self.sizes()[list_indices]
        ends = np.cumsum(sizes)
        value_indices = np.arange(sizes.sum()) + np.repeat(
            self.offsets[list_indices] - (ends - sizes), sizes
        )
        return Ragged.of_sizes(self.values[value_indices], sizes)

    def expand(self, table: "Ragged") -> "Ragged":
        """Replace each value with the list at that index in `table`, flattened into its parent list."""
        gathered = table.take(self.values)
        return Ragged(gathered.values, gathered.offsets[self.offsets])

    def means(self) -> np.ndarray:
        """Return the mean of each list, or 0 for an empty list."""
        return np.bincount(self.owners(), self.values, len(self)) / np.maximum(
            self.sizes(), 1
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def find(
    sorted_keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    """Look up the value of each query key by binary search, returning `default` for missing keys."""
    if not len(sorted_keys):
        return np.full(len(query_keys), default, values.dtype)
    indices = np.minimum(np.searchsorted(sorted_keys, query_keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == query_keys, values[indices], default)


def utf8_bytes(texts: pa.Array) -> Ragged:
    """Return a zero-copy view of the UTF-8 bytes of `texts`, which must not contain nulls."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return Ragged(
        np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def slice_by_size(
    values: pa.Array, sizes: np.ndarray, target_size: int
) -> Iterator[pa.Array]:
    """Yield consecutive slices with a total size of about `target_size` each, never splitting a value."""
    split_points = (
        np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // target_size)) + 1
    )
    for start, end in pairwise([0, *split_points, len(values)]):
        yield values[start:end]


def slice_texts(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Group whole texts into slices of about `slice_bytes`, replacing nulls with empty strings."""
    filled = texts.fill_null("") if texts.null_count else texts
    return slice_by_size(filled, pc.binary_length(filled).to_numpy(), slice_bytes)


def make_text_udf(
    kernel: Callable[[pa.Array], pa.Array | np.ndarray],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `kernel` to slices of a text column. Nulls are passed as empty strings."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(kernel(text_slice))
                for text_slice in slice_texts(texts, slice_bytes)
            ]
        )

    # Kernels are deterministic, but marking the UDF nondeterministic stops the optimizer re-evaluating it at each use.
    return arrow_udf(apply, return_type).asNondeterministic()
