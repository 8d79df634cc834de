import zlib

import pytest

from tallyhouse import cli
from tallyhouse.llm import jobs
from tallyhouse.session import run_concurrently
from tests.support import read_rows, submit_selected_jobs

PER_DOCUMENT_JOBS = [
    job for job in cli.discover_jobs([jobs]).values() if job is not jobs.format_chats
]


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Submit jobs on two files: one with no words, one with only deliberately invalid UTF-8."""
    input_dir = tmp_path_factory.mktemp("barren")
    for rows in ("(1, string(NULL)), (2, ' ')", "(3, repeat(string(X'FF20C3'), 300))"):
        docs = spark.sql(
            f"SELECT *, 'en' lang, 'web' source FROM VALUES {rows} t(doc_id, text)"
        )
        docs.coalesce(1).write.parquet(f"{input_dir}/documents.parquet", "append")
    docs.selectExpr("doc_id AS item_id", "text").write.parquet(
        f"{input_dir}/benchmark.parquet"
    )
    yield from submit_selected_jobs(request, spark.newSession(), str(input_dir))


@pytest.mark.parametrize("job", PER_DOCUMENT_JOBS, ids=lambda job: job.__name__)
def test_returns_one_row_per_blank_or_invalid_utf8_document(job, results):
    assert sorted(results[job].result()["doc_id"].to_pylist()) == [1, 2, 3]


def test_cli_runs_corpus_job(spark, sample_dir, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    assert cli.main(["format_chats", "--data-dir", sample_dir], [jobs]) == 0
    assert "<s>[INST]" in capsys.readouterr().out


def test_models_meet_quality_thresholds_on_held_out_documents(spark, sample_dir):
    scores, predictions = run_concurrently(
        spark,
        lambda: jobs.score_documents(spark, sample_dir).filter("held_out").collect(),
        lambda: jobs.identify_languages(spark, sample_dir).filter("held_out").collect(),
    )
    labels = {row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")}
    assert {row.doc_id for row in scores} == {
        n for n in labels if zlib.crc32(b"%d" % n) % 7 == 2
    }
    assert sum(row.score > row.base_score for row in scores) > 0.9 * len(scores)
    assert sum(row.lang_pred == labels[row.doc_id] for row in predictions) > 0.97 * len(
        predictions
    )
