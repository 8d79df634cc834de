"""A minimal perfect hash function: maps n distinct keys to 0..n - 1 using a few bits per key.

Keys are hashed into a bit array. Keys that do not collide set their bit, and colliding keys move
on to the next, smaller level. A key's index is its rank: the number of set bits before its own
(Limasset et al., "Fast and scalable minimal perfect hashing for massive key sets", 2017).
"""

from typing import Self

import numpy as np

from tallyhouse.llm.arrays import mix64, lengths_to_offsets

_BITS_PER_KEY = 2


class PerfectHash:
    def __init__(self, level_sizes: np.ndarray, words: np.ndarray):
        self._rows = lengths_to_offsets(level_sizes)
        self._words = words
        self._set_before = lengths_to_offsets(np.bitwise_count(words))

    @classmethod
    def build(cls, keys: np.ndarray) -> Self:
        """Build the hash function from unsigned 64-bit ``keys``, ignoring duplicates."""
        keys, levels = np.unique(keys), []
        while len(keys):
            size = 64 * (_BITS_PER_KEY * len(keys) // 64 + 1)
            positions = _bit_positions(keys, len(levels), size)
            is_unique = np.bincount(positions, minlength=size) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[positions]]
        return cls(
            np.array(list(map(len, levels))),
            np.concatenate([np.zeros(0, "<u8"), *levels]),
        )

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key. An unknown key maps to -1 or to another key's index."""
        indices = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (start, stop) in enumerate(
            zip(self._rows, self._rows[1:], strict=False)
        ):
            word, bit = np.divmod(
                64 * start + _bit_positions(keys[pending], level, 64 * (stop - start)),
                64,
            )
            mask = np.uint64(1) << bit.astype(np.uint64)
            ranks = self._set_before[word] + np.bitwise_count(
                self._words[word] & (mask - 1)
            )
            is_set = self._words[word] & mask > 0
            indices[pending[is_set]], pending = ranks[is_set], pending[~is_set]
            if not len(pending):
                break
        return indices

    def to_bytes(self) -> bytes:
        """Serialize as little-endian 64-bit words: level count, level sizes in words, bit arrays."""
        header = np.array([len(self._rows) - 1, *np.diff(self._rows)], "<u8")
        return header.tobytes() + self._words.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        words = np.frombuffer(data, "<u8")
        return cls(*np.split(words[1:], [int(words[0])]))


def _bit_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix64(mix64(keys) + np.uint64(level)) % np.uint64(size)).astype(np.int64)
