import random
from itertools import combinations

import pytest

from tallyhouse.llm import frequencies
from tallyhouse.llm.components import connected_components
from tallyhouse.llm.corpus import ScratchTables
from tallyhouse.llm.jaccard_join import near_duplicate_components
from tests.llm.texts import generate_words, replace_words
from tests.support import assert_same_rows, collect_rows


def find_connected_components(nodes, edges):
    component = {node: node for node in nodes}
    while any(component[a] != component[b] for a, b in edges):
        for a, b in edges:
            component[a] = component[b] = min(component[a], component[b])
    return component


def brute_force_components(texts, width=5, percent=75):
    shingles = {}
    for doc_id, text in texts.items():
        words = text.encode().lower().split()
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= percent * len(shingles[a] | shingles[b])
    ]
    return [
        (n, len(shingles[n]), root)
        for n, root in find_connected_components(shingles, edges).items()
    ]


def test_edge_case_components_match_brute_force(odd_docs, odd_texts):
    assert_same_rows(
        near_duplicate_components(odd_docs), brute_force_components(odd_texts)
    )


def test_clusters_near_threshold_match_brute_force(corpus, monkeypatch):
    monkeypatch.setattr(frequencies, "BLOCK_BYTES", 10_000)
    rng = random.Random(1)
    texts = [generate_words(n, 100) for n in range(4)]
    for n in range(300):
        indices = set(rng.sample(range(100), rng.randint(1, 4)))
        texts.append(replace_words(rng.choice(texts), indices, f"x{n % 3}"))
    texts += [
        generate_words("footer", 60) + generate_words(f"own {n}", n) for n in range(30)
    ]
    rng.shuffle(texts)
    texts = dict(enumerate(map(" ".join, texts)))
    expected = brute_force_components(texts)
    assert 20 < len({component for *_, component in expected}) < 200
    assert_same_rows(near_duplicate_components(corpus(texts)), expected)


def test_finds_edges_between_non_representative_documents(corpus):
    rng = random.Random(2)
    token_sets = (
        rng.sample("abcdefghijklmnopqrst", rng.randint(6, 9)) for _ in range(400)
    )
    texts = dict(enumerate(map(" ".join, token_sets)))
    expected = brute_force_components(texts, width=1, percent=70)
    assert_same_rows(
        near_duplicate_components(corpus(texts), width=1, percent=70), expected
    )


def test_similarity_threshold_is_inclusive(corpus):
    texts = {
        1: "a b c d e f g",
        2: "a b c d e f g h",
        3: "p q r s t u",
        4: "p q r s t u v",
    }
    expected = [(1, 3, 1), (2, 4, 1), (3, 2, 3), (4, 3, 4)]
    assert_same_rows(near_duplicate_components(corpus(texts)), expected)


def test_empty_input_returns_no_components(no_docs):
    assert collect_rows(near_duplicate_components(no_docs)) == []


@pytest.mark.parametrize("task_links", [10, 10_000])
def test_components_are_independent_of_per_task_edge_limit(table, task_links):
    path = random.Random(3).sample(range(100), 100)
    edges = [
        *zip(path, path[1:], strict=False),
        *((500, n) for n in range(200, 260)),
        (-1, -2),
    ]
    df = table("a long, b long", edges * 2)
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with ScratchTables(df.sparkSession) as scratch_tables:
        assert_same_rows(
            connected_components(df, scratch_tables, task_links), expected.items()
        )
