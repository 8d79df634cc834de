"""Vectorized word splitting and hashing for batches of texts."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    HASH_MULTIPLIER,
    sliding_uint64,
    mix64,
    lengths_to_offsets,
    pack_binary_column,
    concat_ranges,
    unpack_binary_column,
)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
# Half-open code point ranges, in ascending order.
_UNSPACED_SCRIPTS = [
    (0x0E00, 0x10A0),  # Thai, Lao, Tibetan, Myanmar
    (0x1780, 0x1800),  # Khmer
    (0x1950, 0x1AB0),  # Tai scripts, Buginese
    (0x1B00, 0x1B80),  # Balinese
    (0x2E80, 0x3130),  # Radicals, kana, Bopomofo
    (0x3190, 0xA4D0),  # Han, Yi
    (0xA980, 0xAAE0),  # Javanese, Cham, more Myanmar and Tai
    (0xF900, 0xFB00),  # Compatibility Han
    (0xFF66, 0xFFA0),  # Half-width kana
    (0x20000, 0x40000),  # Rare Han
]
_UNSPACED_PUNCTUATION = [
    (0x2000, 0x2070),
    (0x3000, 0x3005),
    (0x3008, 0x3021),
    (0xFF01, 0xFF10),
    (0xFF1A, 0xFF21),
    (0xFF3B, 0xFF41),
    (0xFF5B, 0xFF66),
]


def not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes other than ASCII whitespace (space, tab through carriage return)."""
    return (data != ord(" ")) & (data - ord("\t") > 4)


def letter_or_digit(data: np.ndarray) -> np.ndarray:
    """Return a mask of lowercase ASCII letters, digits and all non-ASCII bytes."""
    return (data - ord("a") < 26) | (data - ord("0") < 10) | (data > 127)


class Words:
    """Splits texts into maximal runs of word bytes, lowercasing A-Z unless ``keep_case`` is set.

    The words of text ``i`` have indices in the range ``offsets[i]:offsets[i + 1]``.
    """

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        is_word: Callable[[np.ndarray], np.ndarray] = not_space,
        keep_case: bool = False,
    ):
        padded = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        self._data, self._text_starts = unpack_binary_column(
            padded if keep_case else pc.ascii_lower(padded)
        )
        self._edges = np.flatnonzero(np.diff(is_word(self._data), prepend=False))
        self._starts, self._stops = self._edges[0::2], self._edges[1::2]
        self.offsets = np.searchsorted(self._starts, self._text_starts)

    def strings(self) -> pa.Array:
        """Return the words as a binary column."""
        words_and_gaps = pack_binary_column(
            self._data, np.append(self._edges, len(self._data))
        )
        return words_and_gaps.take(np.arange(0, len(self._edges), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, covering all of its bytes."""
        byte_windows = sliding_uint64(self._data)
        lengths = self._stops - self._starts

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            chunk = byte_windows[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            return mix64(mix64(chunk) + remaining.astype(np.uint64))

        hashes = hash_chunks(self._starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_counts)
        chunk_offsets = 8 * concat_ranges(1, tail_counts)
        tail_hashes = hash_chunks(
            self._starts[word_indices] + chunk_offsets,
            lengths[word_indices] - chunk_offsets,
        )
        hashes[long_words] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(tail_counts)[:-1]
        )
        return hashes

    def byte_spans(self, word_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and stop UTF-8 byte offsets of the given words within their texts."""
        text_starts = self._text_starts[self.text_of(word_indices)]
        return (
            self._starts[word_indices] - text_starts,
            self._stops[word_indices] - text_starts,
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def window_starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each ``width``-word window in a text, and per-text offsets."""
        counts = np.maximum(np.diff(self.offsets) - width + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), lengths_to_offsets(counts)


class UnspacedWords(Words):
    """``Words`` that treats each character of an unspaced script as a word. Needs valid UTF-8."""

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        is_word: Callable[[np.ndarray], np.ndarray],
    ):
        super().__init__(texts, is_word)
        word_mask = is_word(self._data)
        word_mask[
            concat_ranges(*_find_chars_in_ranges(self._data, _UNSPACED_PUNCTUATION))
        ] = False
        starts, sizes = _find_chars_in_ranges(self._data, _UNSPACED_SCRIPTS)
        split_points = np.union1d(starts, starts + sizes)
        split_points = split_points[
            word_mask[split_points - 1] & word_mask[split_points]
        ]
        edges = np.flatnonzero(np.diff(word_mask, prepend=False))
        self._edges = np.sort(np.concatenate([edges, split_points, split_points]))
        self._starts, self._stops = self._edges[0::2], self._edges[1::2]
        self.offsets = np.searchsorted(self._starts, self._text_starts)
        self.unspaced_counts = np.diff(
            np.searchsorted(starts[word_mask[starts]], self._text_starts)
        )


def _find_chars_in_ranges(
    data: np.ndarray, code_ranges
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and sizes of the 3- and 4-byte characters within ``code_ranges``."""
    starts = np.flatnonzero(data >= 0xE0)
    b0, b1, b2, b3 = (data[starts + n].astype(np.int64) for n in range(4))
    code_points = (b0 & 15) << 12 | (b1 & 63) << 6 | b2 & 63
    is_four_byte = b0 >= 0xF0
    code_points = np.where(is_four_byte, code_points << 6 | b3 & 63, code_points)
    in_range = np.searchsorted(np.ravel(code_ranges), code_points, "right") % 2 == 1
    return starts[in_range], 3 + is_four_byte[in_range]


def pattern_hashes(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Return, for each word, a combined hash of the words at the given relative offsets."""
    padded = np.concatenate([hashes, np.zeros(max(offsets), np.uint64)])
    combined = np.zeros(len(hashes), np.uint64)
    for offset in offsets:
        combined += padded[offset : offset + len(hashes)]
        combined *= HASH_MULTIPLIER
    return combined


def window_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window of ``width`` hashes.

    Selection depends only on window content, so identical passages select the same minimizers.
    """
    minima = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        minima[:-step] = np.minimum(minima[:-step], minima[step:])
        span += step
    return (minima & 0xFFFFFFFF).view(np.int64)
