import pytest

import corpus_pipeline
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    checksum,
    generate_words,
    replace_words,
    text,
    encode_texts,
)
from tests.support import assert_same_rows, collect_rows

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def folder(table, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("corpus")
    benchmark_df = table("item_id long, text string", [(0, text(5, 30))])
    benchmark_df.write.parquet(str(input_dir / "benchmark.parquet"))
    return str(input_dir)


def test_pipeline_applies_every_stage(table, folder):
    clean = {n: text(f"clean {n}", 150) for n in range(30)}
    passage = text("passage", 90)
    dirty = {
        40: "too short",
        41: " | ".join(generate_words("made-up junk", 100)),
        42: clean[0],
        43: " ".join(replace_words(clean[1].split(), {70})),
        44: f"{text('a', 100)}.{passage}",
        45: f"{text('b', 100)},{passage}",
        46: f"{text('c', 100)} {text(5, 30)}",
    }
    docs = table(
        DOCUMENT_SCHEMA,
        [(n, t, "en", "web", len(t)) for n, t in (clean | dirty).items()],
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    expected = clean | {n: dirty[n].removesuffix(passage) for n in (44, 45)}
    chunks_df = corpus_pipeline.run(docs.sparkSession, folder).select(
        "doc_id", "ids_crc32"
    )
    assert_same_rows(
        chunks_df, [(n, checksum(ids)) for n, ids in encode_texts(expected).items()]
    )


def test_removes_duplicate_passage_of_fifty_short_words(corpus, folder):
    long_enough, too_short = (" ".join(f"{n}w{i}" for i in range(n)) for n in (50, 49))
    assert len(long_enough) < 400
    passages = [long_enough, long_enough, too_short, too_short]
    texts = {
        n: f"{text(n, 30)} <{n} {passage} {n}>" for n, passage in enumerate(passages)
    }
    docs = corpus(texts)
    result_df = STAGES["repeated_strings"](docs.sparkSession, docs, folder)
    assert_same_rows(
        result_df, [(n, t.replace(long_enough, "")) for n, t in texts.items()]
    )


@pytest.mark.parametrize(
    "stage, dropped",
    [
        ("quality_rules", {6, 7, 8, 9, 10, 11, 12, 13, 14, 16}),
        ("near_duplicates", {1, 2, 3, 10}),
        ("repeated_strings", {0, 1, 13, 14}),
        ("decontamination", {-5}),
        ("packing", set()),
    ],
)
def test_stages_handle_edge_case_and_empty_input(
    stage, dropped, odd_docs, odd_texts, no_docs, folder
):
    spark = odd_docs.sparkSession
    result_df = STAGES[stage](spark, odd_docs, folder)
    assert {row.doc_id for row in result_df.collect()} == set(odd_texts) - dropped
    if stage != "packing":
        assert result_df.dtypes == odd_docs.dtypes
        assert result_df.count() == len(odd_texts) - len(dropped)
    assert collect_rows(STAGES[stage](spark, no_docs, folder)) == []
