"""A contiguous byte array for batches of text, and array utilities shared by several operators."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash

# Odd multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class TextArray:
    """UTF-8 texts in one contiguous buffer; text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, values: pa.Array | pa.ChunkedArray | Sequence[str | bytes | None]
    ) -> Self:
        """Build a `TextArray` from an Arrow array or a sequence, treating nulls as empty strings."""
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        elif not isinstance(values, pa.Array):
            values = pa.array(values, pa.large_binary())
        values = values.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> bytes:
        return self.data[self.offsets[index] : self.offsets[index + 1]].tobytes()

    def __iter__(self) -> Iterator[bytes]:
        data = self.data.tobytes()
        return (data[start:end] for start, end in pairwise(self.offsets.tolist()))

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def slices(self, max_bytes: int) -> Iterator[Self]:
        """Yield batches of whole texts up to `max_bytes`; an oversized text gets its own batch."""
        first = 0
        while first < len(self):
            start = self.offsets[first]
            last = max(
                first + 1, np.searchsorted(self.offsets, start + max_bytes, "right") - 1
            )
            offsets = self.offsets[first : last + 1]
            yield type(self)(self.data[start : offsets[-1]], offsets - start)
            first = last

    def code_points(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all code points and their starting byte offsets."""
        points = np.frombuffer(
            self.data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        return points, np.flatnonzero(self.data & 0xC0 != 0x80)

    def runs(self, mask: np.ndarray) -> tuple[Self, np.ndarray]:
        """Return each text's maximal runs of bytes where `mask` is true, and their start offsets."""
        is_start = np.ones(len(mask) + 1, bool)
        is_start[1:] = ~mask
        is_start[self.offsets] = True
        is_start = is_start[:-1] & mask
        run_bytes = self.data[mask]
        offsets = np.append(np.flatnonzero(is_start[mask]), len(run_bytes))
        return type(self)(run_bytes, offsets), np.flatnonzero(is_start)

    def translated(self, table: bytes) -> Self:
        """Return a copy with every byte mapped through `table`, as in `bytes.translate`."""
        data = np.frombuffer(self.data.tobytes().translate(table), np.uint8)
        return type(self)(data, self.offsets)

    def word_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Split on ASCII whitespace and return each word's hash and starting byte offset."""
        words, starts = self.runs((self.data != 32) & (self.data - 9 > 4))
        unique_words, inverse = words.distinct()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )
        return hashes[inverse], starts

    def distinct(self) -> tuple[list[bytes], np.ndarray]:
        """Dictionary-encode the texts, returning the unique values and each text's index into them."""
        encoded = self.to_arrow().dictionary_encode()
        values = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        return values, encoded.indices.to_numpy()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to distribute unsigned 64-bit values uniformly."""
    values = (values ^ values >> 31) * _GOLDEN_GAMMA
    values = (values ^ values >> 29) * _MIX_MULTIPLIER
    return values ^ values >> 32


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays of hashes element-wise. The result depends on argument order."""
    return (first ^ first >> 29) * _GOLDEN_GAMMA + second


def sliding_reduce(
    values: np.ndarray,
    window_size: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window by doubling; the subwindows passed to `combine` may overlap."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size += step
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert contiguous segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ranges `[start, start + size)`."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment defined by `offsets`, which must cover all values. Empty segments sum to 0."""
    is_nonempty = offsets[1:] > offsets[:-1]
    sums = np.zeros(len(is_nonempty), values.dtype)
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and any that differs from its predecessor."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def merge_spans(spans: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans, and return them in ascending order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged
