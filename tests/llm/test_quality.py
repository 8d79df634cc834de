import random
import re
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import quantile_sketch
from tallyhouse.llm.quality import evaluate_quality, compute_text_metrics
from tests.llm.texts import generate_words, text
from tests.support import assert_same_rows, get_physical_plan, collect_rows

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_expected_metrics(doc_id, document):
    words = WORD_PATTERN.findall(document)
    lines = list(filter(WORD_PATTERN.search, document.split("\n")))
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)
    }
    n_symbols, n_dup_lines = sum(map(document.count, "#*$%&|<>")), len(lines) - len(
        set(lines)
    )
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )


def generate_text_with_symbols(seed):
    return " | ".join(generate_words(seed, 100))


def test_text_metrics_match_python_reference(corpus):
    rng = random.Random(7)
    fragments = [
        "a ",
        "a ",
        "b ",
        "A ",
        "😀# ",
        "\n",
        "\r\n",
        "\x0b",
        "\xa0",
        "\x85",
        "\x1c",
    ]
    texts = {
        n: "".join(rng.choices(fragments[: 3 + n % 9], k=n % 60)) for n in range(400)
    }
    docs = corpus(texts).selectExpr("*", "'en' AS lang", "'web' AS source")
    metrics_df = compute_text_metrics(docs).select(METRIC_COLUMNS)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(metrics_df))
    assert_same_rows(
        metrics_df, [compute_expected_metrics(*item) for item in texts.items()]
    )


def test_returns_one_quality_result_per_edge_case_document(odd_docs, odd_texts):
    expected = [compute_expected_metrics(*item) for item in odd_texts.items()]
    expected = [(*row, row[1] < 10 or 100 * row[5] > 20 * row[1]) for row in expected]
    quality_df = evaluate_quality(odd_docs).select(
        *METRIC_COLUMNS, "base_failed", "kept"
    )
    assert_same_rows(quality_df, [(*row, not row[-1]) for row in expected])


def test_thresholds_are_computed_per_language_and_source(table):
    groups = [
        ("en", "news", 400),
        ("en", "code", 60),
        (None, None, 60),
        ("xx", "code", 60),
    ]
    rows = [
        (
            text(n, 100) if source == "news" else generate_text_with_symbols(n),
            lang,
            source,
            [],
        )
        for lang, source, size in groups
        for n in range(size)
    ]
    # Add synthetic low-quality news, and symbol-heavy text in groups too small for their own thresholds.
    rows += [
        (generate_text_with_symbols(1), "en", "news", ["symbols"]),
        (text(1, 100).upper(), "en", "news", ["capitals"]),
        (" ".join(text(1, 300).replace(" ", "")[::3]), "en", "news", ["word_length"]),
        (
            " ".join(f"{word} {word}" for word in generate_words(1, 50)),
            "en",
            "news",
            ["echoes"],
        ),
        (generate_text_with_symbols(1), "en", "blog", ["symbols"]),
        (generate_text_with_symbols(1), "xx", "blog", []),
    ]
    schema = "doc_id long, text string, lang string, source string"
    quality_df = evaluate_quality(
        table(schema, [(n, *row[:3]) for n, row in enumerate(rows)])
    )
    expected = [(n, row[3], not row[3]) for n, row in enumerate(rows)]
    assert_same_rows(quality_df.select("doc_id", "failed_signals", "kept"), expected)


def test_merged_sketch_quantiles_are_within_relative_error(table):
    values = np.append(np.random.default_rng(8).lognormal(0, 2, 3000), np.zeros(500))
    df = table(
        "part int, value double", [(n % 7, v) for n, v in enumerate([*values, None])]
    )
    sketches = quantile_sketch.build_sketch(
        df.selectExpr("*", "0 AS whole"), ["whole", "part"], "value"
    )
    probabilities = {"low": 0.1, "middle": 0.5, "high": 0.99}
    merged = quantile_sketch.merge(sketches, ["whole"])
    _, count, *actual = quantile_sketch.quantiles(
        merged, ["whole"], probabilities
    ).first()
    expected = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    assert count == 3500
    assert actual == pytest.approx(expected, rel=quantile_sketch.RELATIVE_ERROR)


def test_empty_input_returns_no_rows(no_docs):
    assert collect_rows(evaluate_quality(no_docs)) == []
