"""Tests for the command-line interface."""

import pytest

from tallyhouse import cli
from tallyhouse.plans import orders_sql
from tests.support import assert_same_rows, collect_rows, run_sql


@pytest.fixture(autouse=True)
def reuse_the_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_help_lists_all_jobs_with_descriptions(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = " ".join(capsys.readouterr().out.split())
    assert "sales_kpis The headline figures" in help_text
    assert all(name in help_text for name in cli.discover_jobs())


def test_result_option_writes_parquet(spark, odd_dir, tmp_path):
    assert (
        cli.main(["clean_orders", "--data-dir", odd_dir, "--result", str(tmp_path)])
        == 0
    )
    expected = run_sql(orders_sql.CLEAN_ORDERS, odd_dir)
    assert_same_rows(spark.read.parquet(str(tmp_path)), collect_rows(expected))


def test_options_are_passed_to_job(spark, odd_dir, tmp_path):
    cli.main(
        [
            "preview_orders",
            "--data-dir",
            odd_dir,
            "--count",
            "2",
            "--result",
            str(tmp_path),
        ]
    )
    assert spark.read.parquet(str(tmp_path)).count() == 2


def test_streaming_job_accepts_files_per_batch(odd_dir, capsys):
    assert (
        cli.main(
            ["stream_order_upserts", "--data-dir", odd_dir, "--files-per-batch", "1"]
        )
        == 0
    )
    assert "order_amount" in capsys.readouterr().out


def test_missing_input_prints_error_and_returns_nonzero(tmp_path, capsys):
    assert cli.main(["sales_kpis", "--data-dir", str(tmp_path)]) == 1
    assert "neither order_rows.parquet nor order_rows.csv" in capsys.readouterr().err
