import random
import re
from collections import Counter
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from tallyhouse.llm.corpus import ScratchTables
from tallyhouse.llm.spans import remove_byte_spans, remove_text_spans
from tallyhouse.llm.suffix_dedup import find_repeated_spans, extend_matches_to_spans
from tallyhouse.llm.suffix_index import SuffixIndex
from tests.support import assert_same_rows, collect_rows


def brute_force_duplicate_spans(texts, size):
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    counts = Counter(
        d[i : i + size] for d in encoded.values() for i in range(len(d) - size + 1)
    )
    spans = []
    for doc_id, doc_bytes in encoded.items():
        covered = bytearray(len(doc_bytes))
        for i in range(len(doc_bytes) - size + 1):
            if counts[doc_bytes[i : i + size]] > 1:
                covered[i : i + size] = b"x" * size
        spans += [(doc_id, *match.span()) for match in re.finditer(b"x+", covered)]
    return spans


@pytest.fixture(scope="module")
def patchwork():
    """Generate small-alphabet texts that share substrings of about 30 bytes."""
    rng = random.Random(4)
    texts = [
        "".join(rng.choices("ab\x00é", k=300)),
        "ab" * 15,
        "c" * 30,
        "d" * 31,
        "xyz" * 11,
    ]
    for _ in range(120):
        fragments = []
        for source in rng.choices(texts, k=3):
            start = rng.randrange(len(source))
            fragments += [
                source[start : start + rng.randint(15, 40)],
                rng.choice("abq"),
            ]
        texts.append("".join(fragments))
    return dict(enumerate(texts))


def test_removes_exactly_the_duplicate_bytes_from_edge_case_documents(
    odd_docs, odd_texts
):
    spans = find_repeated_spans(odd_docs)
    expected = brute_force_duplicate_spans(odd_texts, 400)
    assert_same_rows(spans, expected)
    deduplicated_rows = collect_rows(remove_byte_spans(odd_docs, spans))
    assert sorted(row[0] for row in deduplicated_rows) == sorted(odd_texts)
    for doc_id, n_bytes, n_removed, n_spans, actual_bytes in deduplicated_rows:
        expected_bytes = bytearray(odd_texts[doc_id].encode())
        doc_spans = [span[1:] for span in expected if span[0] == doc_id]
        for start, stop in reversed(doc_spans):
            del expected_bytes[start:stop]
        assert (n_bytes - n_removed, n_spans, actual_bytes) == (
            len(expected_bytes),
            len(doc_spans),
            expected_bytes,
        )


def test_reopened_index_merges_levels_and_finds_all_duplicates(
    corpus, patchwork, tmp_path
):
    docs = corpus(patchwork)
    spark = docs.sparkSession
    batch_matches = []
    level_sizes = []
    with ScratchTables(spark) as scratch:
        for batch in range(5):
            index = SuffixIndex(spark, str(tmp_path), min_bytes=30)
            batch_matches.append(
                index.add(docs.filter(docs.doc_id % 5 == batch), scratch)
            )
            level_sizes.append([len(level) for level in index.levels()])
        assert level_sizes == [[1], [1, 1], [2, 1], [2, 1, 1], [4, 1]]
        matches = reduce(DataFrame.union, batch_matches).distinct()
        for contexts_per_task in (3, 1000):
            spans = extend_matches_to_spans(matches, docs, 30, contexts_per_task)
            assert_same_rows(spans, brute_force_duplicate_spans(patchwork, 30))

    files = sorted(tmp_path.glob("*/batches-0-4/*.parquet"))
    entries = [
        entry for file in files for entry in spark.read.parquet(str(file)).collect()
    ]
    suffixes = [patchwork[e.doc_id].encode()[e.start + e.lead :][:8] for e in entries]
    assert suffixes and suffixes == sorted(suffixes)


def test_empty_input_returns_no_spans(no_docs):
    assert (
        collect_rows(
            remove_byte_spans(no_docs, find_repeated_spans(no_docs, batches=3))
        )
        == []
    )


def test_span_removal_preserves_valid_utf8_and_columns(table):
    rows = [("aé😀bñc", 1, 6), ("gone \n", 2, 6), (None, 3, None), ("", 4, 9)]
    docs = table("text string, doc_id long, n_chars int", rows)
    spans = table(
        "doc_id long, start int, stop int",
        [(1, 2, 4), (1, 3, 4), (1, 9, 10), (2, 0, 4)],
    )
    assert_same_rows(remove_text_spans(docs, spans), [("abc", 1, 3), *rows[2:]])
