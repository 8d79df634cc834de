import random
import re
from itertools import combinations

import pytest

from tallyhouse.errors import InputError
from tallyhouse.llm.decontamination import (
    OverlapRule,
    contamination_report,
    find_overlaps,
)
from tallyhouse.llm.spans import merge_spans
from tests.llm.texts import generate_words, replace_words, text
from tests.support import assert_same_rows, collect_rows

BENCHMARK_SCHEMA = "item_id long, text string"


def brute_force_overlapping_bytes(document, items):
    """Return overlapping byte offsets by comparing all document and benchmark item n-grams."""
    tokens = list(re.finditer(rb"[a-z0-9\x80-\xff]+", document.encode()))
    covered = set()
    for item in (item.encode().split() for item in items):
        size, max_mismatches = (13, 2) if len(item) >= 13 else (len(item), 0)
        for offset in range(len(tokens) - size + 1 if size >= 7 else 0):
            ngram = tokens[offset : offset + size]
            for start in range(len(item) - size + 1):
                if (
                    sum(a[0] != b for a, b in zip(ngram, item[start:], strict=False))
                    <= max_mismatches
                ):
                    covered.update(range(ngram[0].start(), ngram[-1].end()))
    return covered


def test_any_two_substitutions_are_tolerated_but_not_three(corpus, table):
    item = generate_words("item", 13)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    docs = corpus(
        {
            n: " ".join(replace_words(item, indices))
            for n, indices in enumerate(substitutions)
        }
    )
    report_df = contamination_report(
        docs, table(BENCHMARK_SCHEMA, [(1, " ".join(item))])
    )
    expected = [(n, len(indices) == 2) for n, indices in enumerate(substitutions)]
    assert_same_rows(report_df.select("doc_id", "contaminated"), expected)


@pytest.mark.parametrize("block_bytes", [400, 10**6])
def test_overlaps_match_brute_force(corpus, table, block_bytes):
    rng = random.Random(6)
    items = [text(size, size) for size in (6, 7, 10, 13, 20, 45)] + ["ha ho " * 12]
    texts = {}
    for n in range(150):
        words = [w for item in rng.choices(items, k=2) for w in item.split()[n % 3 :]]
        texts[n] = ", ".join(
            replace_words(words, rng.choices(range(len(words)), k=n % 7))
        )
    benchmark_df = table(BENCHMARK_SCHEMA, enumerate(items))
    overlaps_df = find_overlaps(corpus(texts), benchmark_df, block_bytes=block_bytes)
    covered = {n: set() for n in texts}
    for doc_id, start, stop in collect_rows(merge_spans(overlaps_df)):
        covered[doc_id].update(range(start, stop))
    assert covered == {
        n: brute_force_overlapping_bytes(document, items)
        for n, document in texts.items()
    }


def test_report_handles_edge_case_documents_and_benchmark(odd_docs, odd_texts, table):
    leak = "; ".join(generate_words("passage", 80)[20:40]).upper()
    items = [
        (1, leak),
        (1, leak),
        (None, leak),
        (2, None),
        (3, ""),
        (4, "one"),
        (5, "?"),
    ]
    report_df = contamination_report(odd_docs, table(BENCHMARK_SCHEMA, items))
    leak_bytes = len(" ".join(generate_words("passage", 80)[20:40]).encode())
    expected = [
        (n, True, 2, leak_bytes) if n in (4, 5, 15) else (n, False, 0, 0)
        for n in odd_texts
    ]
    assert_same_rows(report_df, expected)


def test_detects_contamination_in_scripts_without_spaces(corpus, table):
    # The questions and their variants are synthetic test data.
    chinese = "小明有三个苹果又买了五个𠮷字糖他现在一共有几个"
    thai = "แมวสามตัวกินปลากี่ตัว"
    leaks = [
        chinese,
        chinese.replace("五", "七"),
        f"{chinese[:7]}， {chinese[7:]}",
        thai,
    ]
    texts = [f"前面的话{leak}后面的话" for leak in [*leaks, chinese[::-1], "你好"]]
    benchmark_df = table(
        BENCHMARK_SCHEMA, enumerate([chinese, thai, "你好", text(1, 20)])
    )
    report_df = contamination_report(corpus(dict(enumerate(texts))), benchmark_df)
    expected = [(n, True, 1, len(leak.encode())) for n, leak in enumerate(leaks)]
    assert_same_rows(report_df, [*expected, (4, False, 0, 0), (5, False, 0, 0)])


def test_empty_input_returns_no_overlaps(corpus, no_docs, table):
    assert (
        collect_rows(
            contamination_report(no_docs, table(BENCHMARK_SCHEMA, [(1, text(1, 20))]))
        )
        == []
    )
    assert (
        collect_rows(
            find_overlaps(corpus({1: text(1, 20)}), table(BENCHMARK_SCHEMA, []))
        )
        == []
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(InputError, match="would miss"):
        OverlapRule(masks=("1111111", "1110010111"))
