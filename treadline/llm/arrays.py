"""Text batches stored as flat NumPy arrays for vectorized operations on bytes and words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

WHITESPACE = b" \t\n\v\f\r"

# Intermediate arrays use about 15 times as much memory as the input text.
_CHUNK_BYTES = 8 * 1024 * 1024


@dataclass(frozen=True)
class TextBuffer:
    """Byte strings in a contiguous buffer: string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBuffer:
        """Create a view of an Arrow string or binary array, which must not contain nulls."""
        values = column.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = values.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
        )
        return cls(np.frombuffer(data_buffer or b"", np.uint8), offsets)[
            0 : len(values)
        ]

    @classmethod
    def of_rows(cls, matrix: np.ndarray) -> TextBuffer:
        """Create a buffer with one byte string per matrix row."""
        return cls(
            matrix.ravel().view(np.uint8),
            np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize,
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, rows: slice) -> TextBuffer:
        offsets = self.offsets[rows.start : rows.stop + 1]
        return TextBuffer(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def balanced(self, target_bytes: int = _CHUNK_BYTES) -> Iterator[slice]:
        """Return consecutive slices of similar byte size, each exceeding ``target_bytes`` by at most one text."""
        return chunk_by_size(np.diff(self.offsets), target_bytes)

    def edges(self) -> np.ndarray:
        """Return a mask over byte offsets 0 through ``len(data)`` that is true where a text starts or ends."""
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[self.offsets] = True
        return is_boundary

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [
            None,
            pa.py_buffer(np.ascontiguousarray(self.offsets, np.int64)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def distinct(self) -> tuple[TextBuffer, np.ndarray]:
        """Dictionary-encode the strings, returning the unique values and each string's index into them."""
        encoded = self.to_arrow().dictionary_encode()
        return TextBuffer.of(encoded.dictionary), encoded.indices.to_numpy()

    def runs(self, class_table: np.ndarray) -> ByteSpans:
        """Return each text's maximal spans of bytes with the same class in ``class_table``, excluding class 0."""
        byte_classes = np.pad(class_table[self.data], 1)
        boundaries = np.flatnonzero(
            self.edges() | (byte_classes[1:] != byte_classes[:-1])
        )
        start_indices = np.flatnonzero(byte_classes[boundaries + 1])
        starts = boundaries[start_indices]
        return ByteSpans(
            starts, boundaries[start_indices + 1], np.searchsorted(starts, self.offsets)
        )


@dataclass(frozen=True)
class ByteSpans:
    """Byte ranges in a :class:`TextBuffer`, such as words. The spans of text ``i`` start at index ``offsets[i]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each span."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def hashes(self, data: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each span in ``data``, reading 8-byte blocks."""
        blocks = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=1)

        def read_blocks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return blocks[starts] << (8 * np.maximum(8 - (ends - starts), 0)).astype(
                np.uint64
            )

        lengths = self.ends - self.starts
        hashes = mix64(read_blocks(self.starts, self.ends)) + lengths.astype(np.uint64)
        long_spans = np.flatnonzero(lengths > 8)
        span_idx, block_idx = expand_counts((lengths[long_spans] - 1) // 8)
        tail = read_blocks(
            self.starts[long_spans[span_idx]] + 8 * (block_idx + 1),
            self.ends[long_spans[span_idx]],
        )
        np.add.at(
            hashes,
            long_spans[span_idx],
            mix64(mix64(tail) + block_idx.astype(np.uint64)),
        )
        return mix64(hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs ``(i, j)`` with ``j < counts[i]``, in order, as two arrays."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - prefix_sums(counts)[group_indices],
    )


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return consecutive slices of similar total size, each exceeding ``target_size`` by at most one item."""
    offsets = prefix_sums(sizes)
    target_offsets = np.linspace(0, offsets[-1], offsets[-1] // target_size + 2)[1:-1]
    boundaries = np.unique([0, *np.searchsorted(offsets, target_offsets), len(sizes)])
    return (slice(start, stop) for start, stop in pairwise(boundaries.tolist()))


def different(values: np.ndarray) -> np.ndarray:
    """Return the sorted unique values. On large integer arrays, sorting is faster than hash-based ``np.unique``."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of ``values`` with a leading 0."""
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
