"""Streaming and incremental jobs match batch results regardless of arrival order or restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.plans import customers_sql, training_set_sql
from tallyhouse.plans.training_set import merge_order_batch, merge_training_set
from tallyhouse.sources.outputs import OutputFolder
from tallyhouse.streaming import increments, jobs, jobs_sql
from tallyhouse.streaming.keyed_table import BATCH_COLUMN, KeyedTable
from tallyhouse.streaming.redeliveries import deduplicate_stream
from tallyhouse.streaming.runner import StreamOptions, read_stream, run_stream
from tests import brute_force
from tests.support import (
    assert_same_rows,
    read_rows,
    collect_rows,
    run_sql,
    write_table,
    write_tables,
)


def shuffle_and_split(data_dir, table_name, num_parts):
    rows = read_rows(data_dir, table_name)
    random.Random(11).shuffle(rows)
    return [rows[part::num_parts] for part in range(num_parts)]


@pytest.fixture
def run_with_stops(spark, tmp_path, monkeypatch):
    """Run a job on a table split into three shuffled files, with a crash and restart midway.

    The crash is the worst case: a batch is written but not yet committed to the checkpoint.
    """
    original_upsert = KeyedTable.upsert

    def upsert_then_crash(table, batch_df, batch_id):
        original_upsert(table, batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("crash")

    def run(job, data_dir, table_name, output_dir=tmp_path / "output"):
        first, second, third = shuffle_and_split(data_dir, table_name, 3)
        write_table(tmp_path, table_name, first, "first")
        write_table(tmp_path, table_name, second, "second")
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crash"
        ):
            patch.setattr(KeyedTable, "upsert", upsert_then_crash)
            job(spark, str(tmp_path), output_dir, StreamOptions(files_per_batch=1))
        write_table(tmp_path, table_name, third, "third")
        return job(spark, str(tmp_path), output_dir, StreamOptions(files_per_batch=1))

    return run


def test_streams_single_file(spark, sample_dir):
    expected = run_sql(customers_sql.CUSTOMER_ORDER_METRICS, sample_dir)
    assert_same_rows(
        jobs.stream_customer_metrics(spark, sample_dir), collect_rows(expected)
    )


def test_empty_stream_returns_empty_table(spark, empty_dir):
    assert jobs.stream_monthly_revenue(spark, empty_dir).isEmpty()


def test_processing_time_trigger_picks_up_new_files_until_stopped(spark, tmp_path):
    session = spark.newSession()
    orders = [{"id": 1, "customer": 7}]
    write_table(tmp_path, "order_rows", orders, "first")
    with ThreadPoolExecutor() as pool:
        options = StreamOptions(every="1 second")
        future = pool.submit(
            jobs.stream_customer_metrics, session, tmp_path, pace=options
        )
        while not (session.streams.active or future.done()):
            time.sleep(0.1)
        [query] = session.streams.active
        try:
            query.processAllAvailable()
            write_table(tmp_path, "order_rows", orders, "_second")
            staged_path = tmp_path / "order_rows.parquet" / "_second.parquet"
            staged_path.rename(staged_path.with_name("second.parquet"))
            query.processAllAvailable()
        finally:
            query.stop()
    assert collect_rows(future.result().select("customer_id", "total_orders")) == [
        (7, 2)
    ]


def test_customer_metrics_count_each_row_exactly_once(run_with_stops, odd_dir):
    metrics_df = run_with_stops(jobs.stream_customer_metrics, odd_dir, "order_rows")
    assert_same_rows(
        metrics_df, collect_rows(run_sql(customers_sql.CUSTOMER_ORDER_METRICS, odd_dir))
    )


def test_monthly_revenue_deduplicates_redelivered_orders(run_with_stops, odd_dir):
    revenue_df = run_with_stops(jobs.stream_monthly_revenue, odd_dir, "order_rows")
    assert_same_rows(
        revenue_df, collect_rows(run_sql(jobs_sql.MONTHLY_CHANNEL_REVENUE_SQL, odd_dir))
    )


@pytest.fixture
def revenue_stream(spark, odd_dir, tmp_path, monkeypatch):
    """Capture the deduplicated order stream that ``stream_monthly_revenue`` aggregates."""
    streams = []
    monkeypatch.setattr(jobs, "run_stream", lambda stream, *_: streams.append(stream))
    jobs.stream_monthly_revenue(spark, odd_dir, str(tmp_path))
    return streams[0]


def test_monthly_revenue_shuffles_orders_once(revenue_stream, capsys):
    revenue_stream.explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_monthly_revenue_truncates_timestamps_to_month_before_shuffle(
    revenue_stream, tmp_path
):
    days = set()

    def collect_days(batch_df, _):
        days.update(collect_rows(batch_df.selectExpr("day(order_date)")))

    run_stream(revenue_stream, collect_days, str(tmp_path / "checkpoint"))
    assert days == {(1,)}


def test_hot_key_duplicates_are_dropped_before_shuffle(spark, tmp_path):
    ids = [i if i % 3 else 0 for i in range(30_000)]
    write_table(tmp_path, "order_rows", [{"id": order_id} for order_id in ids])
    deduplicated_df = deduplicate_stream(
        read_stream(spark, tmp_path, "order_rows"), "id"
    )
    writer = deduplicated_df.writeStream.format("noop").trigger(availableNow=True)
    query = writer.start(checkpointLocation=str(tmp_path / "checkpoint"))
    query.awaitTermination()
    [progress] = query.recentProgress
    assert progress.sink.numOutputRows == len(set(ids))
    assert (
        sum(
            op.customMetrics["numDroppedDuplicateRows"]
            for op in progress.stateOperators
        )
        < 10
    )


def test_monthly_revenue_keeps_first_valid_row_per_id(spark, tmp_path):
    # The orders and their malformed values are synthetic test data.
    columns = ["id", "customer", "createdat", "saleschannel", "totalamount"]
    rows = [
        (1, 7, "31/02/2024", "APP", "1"),
        (1, None, "01/03/2024", "APP", "2"),
        (1, 7, "2024-03-31T23:30:00-01:00", "APP", "4"),
        (1, 7, "01/05/2024", "WEB", "8"),
        (None, 7, "30/04/2024 23:59", None, "16"),
        (None, 7, "02/04/2024", None, "32"),
        (2, 7, "03/04/2024", "", "1,5"),
        (3, 7, None, None, None),
    ]
    totals = [("APP", 1, 4.0, 4.0), (None, 1, 16.0, 16.0), ("", 1, 0.0, None)]
    expected = [(date(2024, 4, 1), *channel_totals) for channel_totals in totals]
    for part, batch_rows in {"first": rows, "empty": [], "again": rows[::-1]}.items():
        orders = [dict(zip(columns, row, strict=True)) for row in batch_rows]
        write_table(tmp_path, "order_rows", orders, part)
        assert_same_rows(
            jobs.stream_monthly_revenue(spark, tmp_path, tmp_path / "out"), expected
        )


def test_order_upserts_keep_only_latest_version(
    spark, run_with_stops, data_dir, tmp_path
):
    orders_df = run_with_stops(jobs.stream_order_upserts, data_dir, "order_docs")
    deliveries = list(
        brute_force.parse_order_documents(read_rows(data_dir, "order_docs"))
    )
    latest = brute_force.get_latest_records(deliveries, "order_id")
    assert_same_rows(
        orders_df,
        [tuple(order[name] for name in orders_df.columns) for order in latest],
    )

    rejected_df = jobs.read_rejected_order_deliveries(
        spark, tmp_path / "output"
    ).select("delivery_id")
    assert_same_rows(
        rejected_df, [(d["delivery_id"],) for d in deliveries if d["order_id"] is None]
    )


def test_cancellation_risk_stream_prunes_unused_columns(
    spark, odd_dir, tmp_path, monkeypatch
):
    columns = set()
    monkeypatch.setattr(jobs, "saved_cancellation_model", lambda *_: None)
    monkeypatch.setattr(
        jobs, "run_stream", lambda stream, *_: columns.update(stream.columns)
    )
    jobs.stream_cancellation_risk(spark, odd_dir, str(tmp_path))
    assert {"id", "customer", "createdat", "deliverytime"} < columns
    assert not columns & {
        "status",
        "displayid",
        "extrainfo",
        "integrationid",
        "updatedat",
    }


def test_keyed_table_reads_only_committed_batches_since_snapshot(
    spark, table, tmp_path
):
    schema = "key string, total bigint"
    output = OutputFolder(spark, tmp_path)
    totals = KeyedTable(output, "totals", schema, ["key"], min_batches_per_snapshot=3)
    for batch_id, key in enumerate(["a", None, "a", "b", None]):
        totals.add(table(schema, [(key, 10**batch_id)]), batch_id)
    assert_same_rows(totals.read(), [("a", 101), ("b", 1000), (None, 10_010)])
    assert {file.split("/")[-3] for file in totals.read().inputFiles()} == {"3", "4"}

    (tmp_path / "totals" / "4" / "changes" / "_SUCCESS").unlink()
    assert_same_rows(totals.read(), [("a", 101), ("b", 1000), (None, 10)])


def test_writer_expires_only_its_own_superseded_directories(spark, table, tmp_path):
    schema = "key string, total bigint"
    output = OutputFolder(spark, tmp_path)
    for batch_ids in ([0], range(1, 8)):
        totals = KeyedTable(
            output, "totals", schema, ["key"], [BATCH_COLUMN], 3, expire=True
        )
        for batch_id in batch_ids:
            totals.add(table(schema, [("a", 1)]), batch_id)
    assert collect_rows(totals.read()) == [("a", 8)]
    assert sorted(int(path.name) for path in tmp_path.glob("totals/*")) == [
        0,
        3,
        4,
        5,
        6,
        7,
    ]


def test_backfill_can_retain_only_latest_version(spark, odd_dir, tmp_path):
    merged_df = merge_training_set(spark, odd_dir, tmp_path, keep_versions=1)
    assert_same_rows(
        merged_df, collect_rows(run_sql(training_set_sql.TRAINING_SET_METRICS, odd_dir))
    )
    assert [path.name for path in tmp_path.glob("merged/*")] == ["3"]


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    output = OutputFolder(spark, tmp_path)
    ids_table = KeyedTable(
        output, "ids", "id bigint", ["id"], min_batches_per_snapshot=1
    )
    for batch_id, num_rows in enumerate([100_000, 1, 1]):
        ids_table.upsert(spark.range(num_rows), batch_id)
    assert ids_table.read().count() == 100_000
    assert not list(tmp_path.glob("ids/*/snapshot"))


def test_batch_merge_is_idempotent_and_recovers_from_crash(
    spark, odd_dir, tmp_path, monkeypatch
):
    tables = {
        name: read_rows(odd_dir, name) for name in ("customer_rows", "sheet_rows")
    }
    first_dir, second_dir = (
        write_tables(tmp_path / str(batch_index), order_rows=orders, **tables)
        for batch_index, orders in enumerate(
            shuffle_and_split(odd_dir, "order_rows", 2)
        )
    )

    def merge_and_compare(batch_dir, expected_dir):
        expected = run_sql(training_set_sql.TRAINING_SET, expected_dir)
        merged_df = merge_order_batch(
            spark, batch_dir, tmp_path / "output", batch_id=batch_dir
        )
        assert_same_rows(
            merged_df.select(expected.schema.names), collect_rows(expected)
        )

    merge_and_compare(first_dir, first_dir)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="crash"):
        failing_df = spark.range(2).selectExpr(
            "id", "string(assert_true(id = 0, 'crash')) AS x"
        )
        patch.setattr(increments, "assemble_training_set", lambda *_: failing_df)
        merge_and_compare(second_dir, odd_dir)
    merge_and_compare(first_dir, first_dir)
    merge_and_compare(second_dir, odd_dir)
    merge_and_compare(second_dir, odd_dir)
