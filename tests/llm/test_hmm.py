import math
import random
from collections import Counter
from itertools import batched, pairwise, product
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import hmm
from tallyhouse.llm.arrays import unpack_binary_column
from tallyhouse.llm.hmm import HiddenMarkovModel
from tests.support import assert_same_rows, collect_rows


def tokenize(text):
    return [*text.encode().lower().split(), b""]


def enumerate_state_paths(parameters, symbols):
    """Yield every hidden state path and its joint probability with the observed symbols."""
    initial, transition, emission = parameters
    for path in product(range(len(initial)), repeat=len(symbols)):
        transition_prob = math.prod(
            transition[state_pair] for state_pair in pairwise(path)
        )
        yield path, initial[path[0]] * transition_prob * emission[symbols, path].prod()


def generate_sentences(seed):
    rng = random.Random(seed)
    word_classes = [
        [f"{prefix}{n}" for n in range(8)] for prefix in ("ab", "cd")[seed % 2]
    ]
    return " ".join(rng.choice(word_classes[n % 2]) for n in range(60))


def test_counts_and_baseline_cover_every_token(odd_docs, odd_texts):
    model = HiddenMarkovModel.fit(
        odd_docs.filter("doc_id < 15"), 3, iterations=1, own_symbols=20
    )
    counts = Counter(
        t for n, text in odd_texts.items() if n < 15 for t in tokenize(text)
    )
    total, expected = counts.total(), []
    for doc_id, text in odd_texts.items():
        token_counts = [counts[token] for token in tokenize(text)]
        baseline = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        expected.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), total, baseline)
        )
    scores_df = model.score(odd_docs)
    assert_same_rows(scores_df.drop("score"), expected)
    assert all(
        -math.inf < score < 0 for (score,) in collect_rows(scores_df.select("score"))
    )


@pytest.mark.parametrize("wanted", [1, 3, 5, 9])
def test_most_frequent_words_are_exact_with_lexicographic_tie_break(table, wanted):
    ranked = [(b"f", 9), (b"a", 7), (b"b", 4), (b"e", 4), (b"c", 3), (b"d", 1)]
    vocab_df = table("token binary, count long", sorted(ranked))
    assert hmm._most_frequent_words(vocab_df, wanted).to_pylist() == [
        word for word, _ in ranked[:wanted]
    ]


def test_score_marginalizes_over_all_state_paths(corpus, tmp_path):
    docs = corpus({1: "a b a b a rang", 2: "b a sang rang"})
    HiddenMarkovModel.fit(docs, states=3, iterations=2, own_symbols=2).save(
        str(tmp_path)
    )
    model = HiddenMarkovModel.load(docs.sparkSession, str(tmp_path))
    symbols = [
        *hmm._tokens_to_symbols(
            pa.array([b"a", b"rang", b"b", b"bang"]), model.own_tokens
        ),
        0,
    ]
    # Smoothed counts for the suffix "ang" total 6: 3 for "rang", 2 for "sang", 1 for unseen words.
    expected = (
        sum(prob for _, prob in enumerate_state_paths(model.parameters, symbols))
        * 3
        / 6
        * 1
        / 6
    )
    score = model.score(corpus({7: "A rang b bang"})).first().score
    assert score == pytest.approx(math.log10(expected), abs=1e-9)


@pytest.mark.parametrize("states", [1, 2, 3, 4])
@pytest.mark.parametrize("run", [2, hmm.TRAINING_RUN])
def test_expected_counts_match_brute_force(states, run, monkeypatch):
    monkeypatch.setattr(hmm, "TRAINING_RUN", run)
    parameters = hmm._init_parameters(np.array([3, 1, 4, 1]), states, seed=1)
    sequences = [[1, 2, 3, 1, 0], [0], [2, 2, 0]]
    initial, transition, emission = (np.zeros_like(param) for param in parameters)
    log_likelihood = 0.0
    for symbols in (
        list(chunk) for sequence in sequences for chunk in batched(sequence, run)
    ):
        likelihood = sum(prob for _, prob in enumerate_state_paths(parameters, symbols))
        log_likelihood += math.log10(likelihood)
        for path, prob in enumerate_state_paths(parameters, symbols):
            initial[path[0]] += prob / likelihood
            np.add.at(emission, (symbols, path), prob / likelihood)
            for state_pair in pairwise(path):
                transition[state_pair] += prob / likelihood
    batch = pa.record_batch(
        {"symbols": [np.array(s, np.uint16).tobytes() for s in sequences]}
    )
    (blocks,) = hmm._expected_counts([batch], SimpleNamespace(value=parameters))
    expected = np.concatenate(
        [initial, transition, emission, log_likelihood], axis=None
    )
    np.testing.assert_allclose(
        unpack_binary_column(blocks["counts"], np.float32)[0], expected, rtol=1e-4
    )


def test_training_improves_and_beats_unigram_baseline_on_held_out_texts(corpus):
    model = HiddenMarkovModel.fit(
        corpus({n: generate_sentences(n) for n in range(200)}), states=4
    )
    assert all(before < after for before, after in pairwise(model.training_scores))
    held_out = model.score(
        corpus({n: generate_sentences(n) for n in range(200, 220)})
    ).collect()
    assert all(row.score > row.base_score + 10 for row in held_out)


def test_fit_and_score_handle_empty_input(no_docs, corpus):
    model = HiddenMarkovModel.fit(no_docs, iterations=1)
    assert collect_rows(model.score(no_docs)) == []
    assert collect_rows(model.score(corpus({1: "a b"})).drop("score")) == [
        (1, 3, 0, 0, 0.0)
    ]
