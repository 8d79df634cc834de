import random
import re
from collections import defaultdict

import pytest

from tallyhouse.llm.jobs import cut_repeated_strings
from tallyhouse.llm.shared_passages import find_shared_passages
from tests.llm.texts import generate_words, text
from tests.support import assert_same_rows


def covered_bytes(spans):
    return {
        (doc_id, offset)
        for doc_id, start, stop in spans
        for offset in range(start, stop)
    }


def find_shared_windows(texts, width):
    spans_by_window = defaultdict(list)
    for doc_id, content in texts.items():
        words = list(re.finditer(rb"\S+", content.encode()))
        for window in (words[i : i + width] for i in range(len(words) - width + 1)):
            spans_by_window[tuple(word[0] for word in window)].append(
                (doc_id, window[0].start(), window[-1].end())
            )
    return [
        span
        for spans in spans_by_window.values()
        if spans[0][0] != spans[-1][0]
        for span in spans
    ]


@pytest.mark.parametrize("width", [7, 50])
def test_shared_passages_match_brute_force(corpus, odd_texts, width):
    rng = random.Random(width)
    shared_words = generate_words("common", 3 * width)
    texts = dict(odd_texts)
    for n in range(1000, 1200):
        excerpt = shared_words[rng.randrange(2 * width) :][: width + rng.randint(-2, 9)]
        texts[n] = f"{text(n, n % 30)} {' '.join(excerpt)}\n{text(-n, n % 7)}"
    actual = find_shared_passages(corpus(texts), width).collect()
    assert covered_bytes(actual) == covered_bytes(find_shared_windows(texts, width))


def test_job_reports_passages_below_removal_threshold(corpus, tmp_path):
    passage = " ".join(f"w{n}" for n in range(55))
    docs = corpus(
        {1: f"one {passage} two", 2: f"three {passage}", 3: text(3, 80), 4: None}
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    result_df = cut_repeated_strings(docs.sparkSession, str(tmp_path))
    expected = [(1, 0, len(passage)), (2, 0, len(passage)), (3, 0, 0), (4, 0, 0)]
    assert_same_rows(
        result_df.select("doc_id", "n_removed", "n_passage_bytes"), expected
    )
