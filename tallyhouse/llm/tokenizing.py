"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import os
from dataclasses import dataclass
from functools import partial
from itertools import batched
from pathlib import Path
from string import punctuation
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from tallyhouse.errors import ConfigurationError
from tallyhouse.llm.arrays import (
    split_batches,
    lengths_to_offsets,
    pack_binary_column,
    unpack_binary_column,
)
from tallyhouse.llm.words import Words

DEFAULT_TOKENIZER = "word_bpe_49k.json"
EOS_ID = 1
REMEMBERED_BYTES = 80 << 20

_SLOT_BITS = 23
_SPACING_PROBE = " It's  one\ttest,\r\n\n( 12 3 )\x0b\u0301e\x0c's - X "


@dataclass(frozen=True)
class Encoder:
    """A serialized tokenizer, its EOS id, and a dtype wide enough for every token id."""

    definition: str
    end_id: int
    id_type: str

    @classmethod
    def from_file(cls, path: str | None = None, end_id: int = EOS_ID) -> Self:
        """Load a tokenizer file, defaulting to the word-level BPE file in TOKENIZER_DIR."""
        if path is None:
            if "TOKENIZER_DIR" not in os.environ:
                raise ConfigurationError("name a tokenizer file, or set TOKENIZER_DIR")
            path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        definition = Path(path).read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(definition, end_id, "<u2" if max_id < 1 << 16 else "<u4")

    def map_encoded(self, texts: DataFrame, func, schema: str) -> DataFrame:
        """Map ``func`` over Arrow batches of ``doc_id`` and binary, EOS-terminated ``ids``."""
        shared = texts.sparkSession.sparkContext.broadcast(
            {"definition": self.definition}
        )
        encode = partial(
            _encode, shared=shared, end_id=self.end_id, id_type=self.id_type
        )
        valid_texts = texts.withColumn("text", make_valid_utf8("text"))
        return valid_texts.mapInArrow(lambda batches: func(encode(batches)), schema)


class _BinaryColumnBuffer:
    """An append-only binary column."""

    def __init__(self):
        self._data = bytearray()
        self._offsets = bytearray(8)

    def __len__(self) -> int:
        return len(self._offsets) // 8 - 1

    def size(self) -> int:
        return len(self._data) + len(self._offsets)

    def extend(self, values: pa.Array) -> None:
        data, offsets = unpack_binary_column(values)
        self._offsets += (offsets[1:] + len(self._data)).data
        self._data += data.data

    def take(self, rows: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).take(rows)


class _CachingTokenizer:
    """Caches token ids per word if per-word and full-text encoding agree on a probe input.

    Each word hashes to two candidate slots that may point to its cache entry. The entry is compared
    with the word, so a collision costs time but never produces wrong ids.
    """

    def __init__(self, definition: str, id_type: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._id_type = id_type
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = pa.array(
            [
                _SPACING_PROBE,
                *added_tokens,
                *(f"and{mark}so{mark}." for mark in punctuation),
            ]
        )
        can_cache_words = np.array_equal(
            self._by_words(probe)[0], self._whole(probe)[0]
        )
        self.encode = self._by_words if can_cache_words else self._whole

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            _decode_utf8(texts), add_special_tokens=False
        )
        ids = [np.array(encoding.ids, self._id_type) for encoding in encodings]
        return np.concatenate(ids), lengths_to_offsets(list(map(len, ids)))

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._words.size() + self._ids.size() > REMEMBERED_BYTES:
            self._forget()
        words = Words(_separate_punctuation(texts), keep_case=True)
        strings, hashes = words.strings(), words.hashes()
        entries = np.zeros(len(hashes), np.int32)
        misses = np.arange(len(hashes))
        for choice in (0, 1):
            entries[misses] = candidates = self._slots[_slots(hashes, choice)]
            mismatches = pc.indices_nonzero(
                pc.not_equal(self._words.take(candidates), strings)
            ).to_numpy()
            misses = misses[mismatches]
            strings = strings.take(mismatches)
            hashes = hashes[mismatches]

        distinct = strings.dictionary_encode()
        entries[misses] = new_entries = distinct.indices.to_numpy() + len(self._words)
        self._learn(distinct.dictionary)
        for choice in (0, 1):
            slots = _slots(hashes, choice)
            self._slots[slots] = np.where(
                self._slots[slots], self._slots[slots], new_entries
            )
            collided = self._slots[slots] != new_entries
            hashes = hashes[collided]
            new_entries = new_entries[collided]
        ids, offsets = unpack_binary_column(self._ids.take(entries), self._id_type)
        return ids, offsets[words.offsets]

    def _learn(self, words: pa.Array) -> None:
        self._words.extend(words)
        for word_batch in batched(_decode_utf8(words), 512):
            encoding = self._tokenizer.encode(
                word_batch, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(encoding.word_ids, np.arange(len(word_batch) + 1))
            self._ids.extend(
                pack_binary_column(np.array(encoding.ids, self._id_type), offsets)
            )

    def _forget(self) -> None:
        """Reset the cache. All free slots point to entry 0, the empty word."""
        self._slots = np.zeros(1 << _SLOT_BITS, np.int32)
        self._words, self._ids = _BinaryColumnBuffer(), _BinaryColumnBuffer()
        self._learn(pa.array([b""]))


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space before punctuation after a letter, so 'word.' reuses the cached 'word'."""
    data, offsets = unpack_binary_column(texts)
    is_punctuation = (data - ord("!") <= ord("/") - ord("!")) & (data != ord("'"))
    positions = 1 + np.flatnonzero((data[:-1] - ord("a") < 26) & is_punctuation[1:])
    spaced = pack_binary_column(
        np.insert(data, positions, ord(" ")),
        offsets + np.searchsorted(positions, offsets),
    )
    return spaced.view(pa.string())


def _slots(hashes: np.ndarray, choice: int) -> np.ndarray:
    return (hashes << choice * _SLOT_BITS >> 64 - _SLOT_BITS).view(np.int64)


def _decode_utf8(texts: pa.Array) -> list[str]:
    return np.asarray(texts.cast(pa.string())).tolist()


def _encode(batches, shared, end_id: int, id_type: str):
    # Each task has one core, so disable tokenizer parallelism. Workers reuse broadcast values,
    # so storing the tokenizer in one preserves its word cache across tasks.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if "tokenizer" not in shared.value:
        shared.value["tokenizer"] = _CachingTokenizer(
            shared.value["definition"], id_type
        )
    for chunk in split_batches(batches, "text", 1 << 19):
        ids, offsets = shared.value["tokenizer"].encode(chunk["text"])
        ids_with_eos = pack_binary_column(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )
        yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": ids_with_eos})
