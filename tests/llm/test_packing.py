import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.errors import InputError
from tallyhouse.llm import tokenizing
from tallyhouse.llm.packing import (
    assign_slots,
    pack_documents,
    build_packed_sequences,
    plan_patterns,
)
from tallyhouse.llm.tokenizing import Encoder
from tests.llm.texts import checksum, encode_texts, tokenizer_file
from tests.support import assert_same_rows, collect_rows


def best_fit_decreasing(lengths, capacity):
    """Pack chunks one at a time with best-fit decreasing and return the sorted sequence lengths."""
    bins = []
    for length in sorted(lengths, reverse=True):
        best_fit = max((used for used in bins if used + length <= capacity), default=0)
        if best_fit:
            bins.remove(best_fit)
        bins.append(best_fit + length)
    return sorted(bins)


def check_contiguous_fills(chunks_df):
    seq_lengths = defaultdict(int)
    for seq_id, offset, length in sorted(
        collect_rows(chunks_df["sequence_id", "offset", "length"])
    ):
        assert offset == seq_lengths[seq_id]
        seq_lengths[seq_id] += length
    return sorted(seq_lengths.values())


@given(st.lists(st.integers(1, 20), max_size=120))
def test_histogram_packing_matches_best_fit_decreasing(lengths):
    patterns = plan_patterns(Counter(lengths), 20)
    sequences = [pattern for count, pattern in patterns for _ in range(count)]
    assert sum(map(Counter, map(dict, sequences)), Counter()) == Counter(lengths)
    seq_lengths = [
        sum(length * n_chunks for length, n_chunks in pattern) for pattern in sequences
    ]
    assert sorted(seq_lengths) == best_fit_decreasing(lengths, 20)


def test_per_word_encoding_matches_full_text_encoding():
    rng = random.Random(10)
    fragments = [
        *"abZé.,'!/-|<1 \n\xa0\u0301\u2003Σİ\x1c",
        "'s",
        "'ll",
        "<|endoftext|>",
        "word",
    ]
    texts = pa.array(["".join(rng.choices(fragments, k=n % 30)) for n in range(20_000)])
    tokenizer = tokenizing._CachingTokenizer(Encoder.from_file().definition, "<u2")
    assert tokenizer.encode == tokenizer._by_words
    for batch in (texts[:10_000], texts):
        np.testing.assert_equal(tokenizer.encode(batch), tokenizer._whole(batch))


def test_plan_size_is_bounded_for_large_counts():
    assert len(plan_patterns({n: 10**9 + n**2 for n in range(1, 513)}, 512)) <= 2 * 512
    with pytest.raises(InputError):
        plan_patterns({513: 1}, 512)


def test_assigns_unique_slots_with_skewed_lengths(table):
    lengths = [7] * 900 + list(range(1, 51)) * 9
    assigned_df = assign_slots(
        table("id long, length long", enumerate(lengths)), ["id"], 50
    )
    assert check_contiguous_fills(assigned_df) == best_fit_decreasing(lengths, 50)


def test_edge_case_documents_are_split_only_above_capacity(
    odd_docs, odd_texts, monkeypatch
):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 1000)
    expected = [
        (doc_id, i // 4096, i, len(ids[i : i + 4096]), checksum(ids[i : i + 4096]))
        for doc_id, ids in encode_texts(odd_texts).items()
        for i in range(0, len(ids), 4096)
    ]
    chunks_df = pack_documents(odd_docs)
    assert_same_rows(chunks_df.drop("sequence_id", "offset"), expected)
    assert check_contiguous_fills(chunks_df) == best_fit_decreasing(
        [row[3] for row in expected], 4096
    )


def test_packed_token_ids_match_whitespace_preserving_tokenizer(corpus):
    texts = {n: "  some\ttext \n" * n for n in range(9)}
    encoder = Encoder.from_file(tokenizer_file("byte_bpe_50k.json"))
    unpacked = {}
    for _, ids, doc_ids, lengths in collect_rows(
        build_packed_sequences(corpus(texts), encoder, 64)
    ):
        assert len(ids) == sum(lengths) <= 64
        for doc_id, length in zip(doc_ids, lengths, strict=True):
            unpacked[doc_id], ids = ids[:length], ids[length:]
    assert unpacked == encode_texts(texts, "byte_bpe_50k.json")


def test_empty_input_returns_no_chunks(no_docs):
    assert collect_rows(pack_documents(no_docs)) == []
