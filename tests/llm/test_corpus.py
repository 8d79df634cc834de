from collections import Counter

import pyarrow as pa
import pytest

from tallyhouse.errors import MissingColumnsError
from tallyhouse.llm import corpus as rules
from tallyhouse.llm import frequencies
from tallyhouse.llm.words import Words
from tests.llm.texts import generate_words, text
from tests.support import assert_same_rows, get_physical_plan, collect_rows


def test_select_texts_keeps_max_text_per_id(table):
    docs = table(
        "doc_id int, text string",
        [(1, "a"), (1, "b"), (1, None), (2, None), (None, "c")],
    )
    assert_same_rows(rules.select_texts(docs), [(1, "b"), (2, "")])
    with pytest.raises(MissingColumnsError, match="text"):
        rules.select_texts(docs.drop("text"))


@pytest.mark.parametrize("limit, broadcast", [(10**6, True), (10, False)])
def test_excluded_ids_are_broadcast_only_within_size_limit(
    spark, monkeypatch, limit, broadcast
):
    monkeypatch.setattr(rules, "DECISION_BYTES", limit)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 1)
    docs = session.range(4).selectExpr("'text' AS text", "id AS doc_id")
    filtered_df = rules.exclude_documents(docs, docs.filter("doc_id > 0"))
    assert ("Broadcast" in get_physical_plan(filtered_df)) == broadcast
    assert collect_rows(filtered_df) == [("text", 0)]


def test_frequencies_are_aggregated_across_blocks(corpus, monkeypatch):
    monkeypatch.setattr(frequencies, "BLOCK_BYTES", 500)

    def extract_words(texts):
        return Words(texts).hashes(), Words(texts).strings()

    def build_output(doc_ids, counts, hashes, words):
        return pa.table({"word": words.cast(pa.string()), "count": counts})

    docs = corpus({n: text(n, n % 40) for n in range(60)})
    result_df = frequencies.map_with_frequencies(
        docs, extract_words, build_output, "word string, count long"
    )
    expected = Counter(word for n in range(60) for word in generate_words(n, n % 40))
    assert_same_rows(result_df.distinct(), expected.items())
