import numpy as np
import pytest

from tallyhouse.llm import language_id
from tallyhouse.llm.language_id import LanguageIdentifier, Network
from tests.llm.texts import generate_words
from tests.support import collect_rows

# Synthetic languages. The first two use the same letters in a different order.
SYLLABLES = {
    "aa": ["kat", "lom", "rin"],
    "bb": ["tak", "mol", "nir"],
    "cc": ["жу", "да", "ко"],
}


def generate_text(lang, seed, count=30):
    return " ".join(generate_words(seed, count, SYLLABLES[lang]))


@pytest.fixture(scope="module")
def model(table, tmp_path_factory):
    langs = ["aa"] * 200 + ["bb", "cc"] * 20
    rows = [(n, generate_text(lang, n), lang) for n, lang in enumerate(langs)]
    docs = table(
        "doc_id long, text string, lang string",
        [*rows, (-1, "x", None), (-2, "1", "dd")],
    )
    path = str(tmp_path_factory.mktemp("languages"))
    LanguageIdentifier.fit(docs, max_documents=90, steps=150).save(
        docs.sparkSession, path
    )
    return LanguageIdentifier.load(docs.sparkSession, path)


def test_predicts_language_of_held_out_texts(model, corpus):
    langs = dict(enumerate([*SYLLABLES] * 30, 1000))
    result_df = model.predict(
        corpus({n: generate_text(lang, n, n % 50 + 2) for n, lang in langs.items()})
    )
    assert model.languages == ("aa", "bb", "cc")
    assert dict(collect_rows(result_df.select("doc_id", "lang_pred"))) == langs


def test_predicts_majority_language_of_full_text(model, corpus):
    result_df = model.predict(
        corpus({1: f"{generate_text('aa', 1, 3000)} {generate_text('bb', 2, 9000)}"})
    )
    assert collect_rows(result_df) == [(1, "bb", pytest.approx(0.75, abs=0.02))]


def test_only_texts_without_letters_are_undetermined(model, odd_docs, odd_texts):
    predictions = collect_rows(model.predict(odd_docs))
    assert sorted(doc_id for doc_id, *_ in predictions) == sorted(odd_texts)
    for doc_id, lang, score in predictions:
        assert (
            (lang != "und")
            == (0 < score <= 1)
            == any(map(str.isalpha, odd_texts[doc_id]))
        )


def test_fit_handles_edge_case_and_empty_input(odd_docs, no_docs, corpus):
    assert LanguageIdentifier.fit(odd_docs, steps=2).languages == ("en",)
    empty_model = LanguageIdentifier.fit(no_docs)
    assert collect_rows(empty_model.predict(corpus({1: "word"}))) == [(1, "und", 0.0)]
    assert collect_rows(empty_model.predict(no_docs)) == []


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(*(w.astype(float) for w in language_id._init_network(3, rng)))
    windows = rng.integers(0, 257, (4, 20))
    labels = np.array([0, 1, 2, 1])

    def loss(weights):
        return -np.log(
            weights.classify(weights.respond(windows)[1])[1][range(4), labels]
        ).mean()

    for name, grad in zip(
        network._fields, network.gradient(windows, labels), strict=True
    ):
        delta = (
            1e-7
            * rng.normal(size=grad.shape)
            * (name != "filters" or network.filters != 0)
        )
        loss_diff = loss(
            network._replace(**{name: getattr(network, name) + delta})
        ) - loss(network)
        assert loss_diff == pytest.approx((grad * delta).sum(), rel=1e-3)
