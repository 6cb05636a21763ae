"""Vectorised operations on Arrow batches of text, processed in slices of bounded size."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Small enough that temporary arrays, a few times the size of a slice, still fit in the CPU cache.
SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows of numbers: row ``i`` holds ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> Self:
        lengths = pc.list_value_length(lists).to_numpy()
        return cls(pc.list_flatten(lists).to_numpy(), lengths_to_offsets(lengths))

    @classmethod
    def from_lists(cls, lists: Sequence[Sequence[int]], dtype: type = np.int64) -> Self:
        values = np.fromiter(chain.from_iterable(lists), dtype)
        return cls(values, lengths_to_offsets(np.fromiter(map(len, lists), np.int64)))

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array, viewing uint64 as int64 since Spark integers are signed."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> Self:
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        return type(self)(
            self.values[concat_ranges(self.offsets[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def sum(self, weights: np.ndarray) -> np.ndarray:
        """Return the per-row sum of ``weights``, which has one entry per value."""
        sums = np.zeros(len(self), weights.dtype)
        non_empty = self.lengths > 0
        sums[non_empty] = np.add.reduceat(weights, self.offsets[:-1][non_empty])
        return sums

    def distinct(self) -> Self:
        """Return each row's distinct values in ascending order."""
        values = self.values.copy()
        for start, stop in pairwise(self.offsets.tolist()):
            values[start:stop].sort()
        is_run_start = run_start_mask(values)
        is_run_start[self.offsets[:-1][self.lengths > 0]] = True
        return type(self)(values, self.offsets).filter(is_run_start)

    def filter(self, mask: np.ndarray) -> Self:
        """Filter each row's values by a boolean ``mask`` with one entry per value."""
        indices = np.flatnonzero(mask)
        return type(self)(self.values[indices], np.searchsorted(indices, self.offsets))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def to_utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return a zero-copy view of each text's UTF-8 bytes. Texts must not be null."""
    _, offsets, data = texts.buffers()
    offset_dtype = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets, offset_dtype, texts.offset + len(texts) + 1)[
        texts.offset :
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return RaggedArray(values, (offsets - offsets[0]).astype(np.int64))


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``slice_bytes`` bytes, without splitting any text.

    Nulls become empty strings.
    """
    texts = texts.cast(pa.string()).fill_null("")
    starts = np.flatnonzero(
        run_start_mask(to_utf8_bytes(texts).offsets[:-1] // slice_bytes)
    )
    for start, stop in pairwise([0, *starts[1:].tolist(), len(texts)]):
        yield texts[start:stop]


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def map_texts(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    text_col: Column | str = "text",
) -> Column:
    """Apply ``kernel`` to slices of ``text_col`` in an Arrow UDF that returns ``return_type``."""

    def apply_kernel(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(text_slice) for text_slice in iter_text_slices(texts)]
        )

    return F.arrow_udf(apply_kernel, return_type)(text_col)
