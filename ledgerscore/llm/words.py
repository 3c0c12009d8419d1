"""Tokenize and shingle Arrow batches of texts using NumPy arrays. Null texts are treated as empty."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes at a time. Intermediate arrays use tens of bytes per input byte.
SLICE_BYTES = 1 << 19

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_segments(offsets: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def sum_segments(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty), dtype)
    sums[non_empty] = np.add.reduceat(
        values[: offsets[-1]], offsets[:-1][non_empty], dtype=dtype
    )
    return sums


def sort_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sort each segment in place and return a mask of each value's first occurrence in its segment."""
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return is_first[:-1]


def hash_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive 64-bit hash of each segment of 64-bit values."""
    salts = (positions_in_segments(offsets) + 1).astype(np.uint64) * _HASH_MULTIPLIER
    return sum_segments(splitmix64(values + salts), offsets, np.uint64)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``limit`` bytes in the ``text`` column."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        slice_ids = lengths_to_offsets(sizes)[:-1] // limit
        boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
        for start, end in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, end - start)


@dataclass(frozen=True)
class TokenizedTexts:
    """Word offsets for a batch of texts. ``data`` holds the concatenated, newline-terminated UTF-8 texts."""

    data: np.ndarray
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading it in 8-byte chunks."""
        lengths = self.ends - self.starts
        chunk_counts = (lengths + 7) >> 3
        chunk_offsets = lengths_to_offsets(chunk_counts)
        byte_positions = np.repeat(
            self.starts, chunk_counts
        ) + 8 * positions_in_segments(chunk_offsets)
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        chunks = (
            windows[byte_positions]
            & _LOW_BYTE_MASKS[
                np.minimum(np.repeat(self.ends, chunk_counts) - byte_positions, 8)
            ]
        )
        return splitmix64(
            hash_segments(chunks, chunk_offsets) + lengths.astype(np.uint64)
        )

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        offsets = np.append(
            np.stack([self.starts, self.ends], axis=1), len(self.data)
        ).astype(np.int32)
        return pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self.data)
        )[::2]

    def shingles(
        self, width: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles in text order, and each text's offsets into them.

        With ``keep_short``, a text with at least one but fewer than ``width`` words forms a single shingle.
        """
        word_counts = self.counts
        padded_offsets = lengths_to_offsets(word_counts + width)
        padded = np.zeros(padded_offsets[-1] + width, np.uint64)
        padded[
            np.repeat(padded_offsets[:-1], word_counts)
            + positions_in_segments(self.bounds)
        ] = self.hashes()
        rolling_hashes = padded[:-width].copy()
        for shift in range(1, width):
            rolling_hashes *= _HASH_MULTIPLIER
            rolling_hashes += padded[shift : shift - width]
        shingle_counts = np.maximum(
            word_counts - width + 1, (word_counts > 0) & keep_short
        )
        offsets = lengths_to_offsets(shingle_counts)
        return (
            splitmix64(
                rolling_hashes[
                    np.repeat(padded_offsets[:-1], shingle_counts)
                    + positions_in_segments(offsets)
                ]
            ),
            offsets,
        )

    def char_span(
        self, text_index: int, start_word: int, end_word: int
    ) -> tuple[int, int]:
        """Return the zero-based, half-open code point span of words ``[start_word, end_word)`` in a text."""
        start = self.starts[self.bounds[text_index] + start_word]
        stop = self.ends[self.bounds[text_index] + end_word - 1]
        char_start = _count_code_points(self.data[self.byte_bounds[text_index] : start])
        return char_start, char_start + _count_code_points(self.data[start:stop])


def tokenize_whitespace(texts: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
    """Split texts into words on ASCII whitespace."""
    data, byte_offsets = _concat_utf8(texts)
    return _tokenize_by_mask(
        data, byte_offsets, (data != 0x20) & (data - np.uint8(0x09) > 4)
    )


def tokenize_normalized(texts: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
    """Split texts into lowercase words without punctuation, for matching that ignores case and formatting."""
    data, byte_offsets = _concat_utf8(pc.utf8_lower(texts))
    word_mask = (
        (data >= 0x80)
        | (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
    )
    # Exclude the UTF-8 sequences for the punctuation ranges U+0080-00BF, U+2000-207F and U+3000-303F.
    two_byte = np.flatnonzero(data == 0xC2)
    three_byte = np.flatnonzero(data >> 1 == 0xE2 >> 1)
    three_byte = three_byte[data[three_byte + 1] <= 0x80 + (data[three_byte] == 0xE2)]
    word_mask[
        np.concatenate(
            [two_byte, two_byte + 1, three_byte, three_byte + 1, three_byte + 2]
        )
    ] = False
    return _tokenize_by_mask(data, byte_offsets, word_mask)


def _concat_utf8(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    combined = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    terminated = pc.binary_join_element_wise(
        combined.cast(pa.string()).fill_null(""), "", "\n"
    )
    _, offsets_buffer, data_buffer = terminated.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(terminated) + 1).astype(
        np.int64
    )
    return np.frombuffer(data_buffer, np.uint8, offsets[-1]), offsets


def _tokenize_by_mask(
    data: np.ndarray, byte_offsets: np.ndarray, word_mask: np.ndarray
) -> TokenizedTexts:
    boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return TokenizedTexts(
        data, byte_offsets, starts, ends, np.searchsorted(starts, byte_offsets)
    )


def _count_code_points(data: np.ndarray) -> int:
    return int(np.count_nonzero(data & 0xC0 != 0x80))
