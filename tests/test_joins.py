"""Tests that skew joins match standard joins and distribute rows evenly across partitions."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, spark_partition_id, when

from tallyhouse.operators import joins
from tallyhouse.operators.joins import (
    attach_global_stats,
    skew_join,
    hot_keys,
    join_with_suffixes,
)
from tallyhouse.plans.orders import join_orders_customers
from tallyhouse.plans.orders_sql import ORDERS_WITH_CUSTOMERS
from tests.support import (
    assert_same_rows,
    max_partition_fraction,
    get_physical_plan,
    collect_rows,
    run_sql,
    write_tables,
)


def make_skewed_df(spark, value_col, num_rows, hot_key):
    """Build a DataFrame with a third of the rows keyed by ``hot_key`` and the rest by row ID."""
    key = when(col("id") % 3 == 0, lit(hot_key)).otherwise(col("id"))
    return spark.range(num_rows, numPartitions=8).select(
        key.alias("key"), col("id").alias(value_col)
    )


def find_plan_nodes(df, node_name):
    """Return the physical plan nodes named ``node_name``. Requires a non-adaptive plan."""
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        children = node.children()
        nodes.extend(children.apply(i) for i in range(children.size()))
    return [node for node in nodes if node.nodeName() == node_name]


def sum_plan_metric(df, node_name, metric):
    """Sum a metric over the plan nodes named ``node_name``. Collect ``df`` before calling."""
    return sum(
        node.metrics().apply(metric).value() for node in find_plan_nodes(df, node_name)
    )


@pytest.fixture(scope="module")
def many_tasks(shuffling_spark):
    session = shuffling_spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    return session


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("hot_left, hot_right", [(1, 2), (None, None), (-1, -2)])
def test_salted_join_matches_standard_join(shuffling_spark, how, hot_left, hot_right):
    left = make_skewed_df(shuffling_spark, "a", 12_000, hot_left)
    right = make_skewed_df(shuffling_spark, "b", 9_000, hot_right)
    assert set(hot_keys(left, "key")) == {hot_left}
    assert_same_rows(
        skew_join(left, right, "key", how, skewed="both"),
        collect_rows(left.join(right, "key", how)),
    )


def test_hot_key_on_both_sides_preserves_all_matches(shuffling_spark):
    left, right = (make_skewed_df(shuffling_spark, name, 7_500, 0) for name in "ab")
    assert hot_keys(left, "key")
    checksum = [count("*"), F.sum(F.hash("a", "b"))]
    joined = skew_join(left, right, "key", skewed="both")
    assert (
        joined.agg(*checksum).first() == left.join(right, "key").agg(*checksum).first()
    )


@pytest.mark.parametrize("hot", [1, None])
def test_hot_key_is_distributed_across_partitions(many_tasks, hot):
    fact_df = make_skewed_df(many_tasks, "a", 90_000, hot)
    dim_df = many_tasks.range(90_000).select(
        col("id").alias("key"), col("id").alias("b")
    )
    assert max_partition_fraction(fact_df.join(dim_df, "key", "left")) > 1 / 3
    assert max_partition_fraction(skew_join(fact_df, dim_df, "key")) < 0.1
    assert (
        max_partition_fraction(skew_join(dim_df, fact_df, "key", skewed="right")) < 0.1
    )


def test_plan_size_does_not_grow_with_hot_key_count(shuffling_spark, monkeypatch):
    df = shuffling_spark.range(5000).select(
        "id", col("id").cast("string").alias("text")
    )
    monkeypatch.setattr(joins, "hot_keys", lambda *_: dict.fromkeys(range(3000), 2))
    joined = skew_join(df, df.select("id"), "id")
    assert len(get_physical_plan(joined)) < 5000
    assert_same_rows(joined, collect_rows(df))


def test_duplicate_rows_are_distributed_across_partitions(many_tasks):
    duplicates_df = make_skewed_df(many_tasks, "a", 90_000, 1).drop("a")
    assert (
        max_partition_fraction(
            skew_join(duplicates_df, duplicates_df.distinct(), "key")
        )
        < 0.2
    )


def test_broadcasts_only_below_size_threshold(spark):
    def get_join_plan(num_rows):
        return get_physical_plan(
            skew_join(spark.range(10), spark.range(num_rows), "id")
        )

    assert "BroadcastHashJoin" in get_join_plan(1_000)
    assert "Broadcast" not in get_join_plan(10**9)


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("hot", [1, None, -1], ids=["repeated", "null", "unknown"])
def test_dominant_key_broadcast_matches_standard_join(shuffling_spark, table, how, hot):
    edge_cases_df = table(
        "key bigint, b bigint", [(None, 1), (None, 1), (1, 2), (1, 2), (2, None)]
    )
    left = make_skewed_df(shuffling_spark, "a", 9_000, hot).union(edge_cases_df)
    for right in (edge_cases_df, edge_cases_df.limit(0)):
        joined = skew_join(left, right, "key", how, broadcast_dominant=True)
        assert_same_rows(joined, collect_rows(left.join(right, "key", how)))


def test_orders_with_dominant_or_null_customer_key_are_not_shuffled(
    many_tasks, tmp_path
):
    customer_ids = [0] * 4000 + [None] * 100 + [*range(1, 8001)]
    data_dir = write_tables(
        tmp_path,
        order_rows=[
            {"id": i, "customer": customer_id}
            for i, customer_id in enumerate(customer_ids)
        ],
        customer_rows=[{"id": i, "status": i % 2} for i in range(5000)],
    )
    joined = join_orders_customers(many_tasks, data_dir)
    assert_same_rows(joined, collect_rows(run_sql(ORDERS_WITH_CUSTOMERS, data_dir)))
    shuffled_orders, shuffled_customers = 8000, 4999
    assert (
        sum_plan_metric(joined, "Exchange", "shuffleRecordsWritten")
        == shuffled_orders + shuffled_customers
    )
    assert sum_plan_metric(joined, "BroadcastExchange", "numOutputRows") == 1


@pytest.mark.parametrize("dominant_rows", [0, 50_000])
def test_non_dominant_hot_keys_are_salted_without_extra_scan(many_tasks, dominant_rows):
    row_id = col("id")
    key = when(row_id < dominant_rows, 0).when(row_id % 30 == 0, 1).otherwise(row_id)
    fact_df = many_tasks.range(150_000).withColumn("key", key)
    dim_df = many_tasks.range(10).select(row_id.alias("key"), row_id.alias("b"))
    joined = skew_join(fact_df, dim_df, "key", broadcast_dominant=True)
    hot_key_partitions = joined.select("key", spark_partition_id()).filter("key = 1")
    assert hot_key_partitions.distinct().count() > 1
    assert len(find_plan_nodes(joined, "Union")) == bool(dominant_rows)
    checksum = [count("*"), F.sum(F.hash("id", "b"))]
    assert (
        joined.agg(*checksum).first()
        == fact_df.join(dim_df, "key", "left").agg(*checksum).first()
    )


def test_suffixes_overlapping_columns_and_compares_mixed_type_keys_as_strings(table):
    orders = table("id int, customer string", [(1, "7"), (2, "07"), (3, None)])
    customers = table("id int, name string", [(7, "Ana"), (None, "Nobody")])
    joined = join_with_suffixes(orders, customers, "customer", "id")
    assert joined.columns == ["id_x", "customer", "id_y", "name"]
    assert_same_rows(
        joined, [(1, "7", 7, "Ana"), (2, "07", None, None), (3, None, None, None)]
    )


def test_attaches_global_stats_without_join(table):
    df = attach_global_stats(
        table("x int", [(1,), (3,)]), top=F.max("x"), mean=avg("x")
    )
    assert "Join" not in get_physical_plan(df)
    assert_same_rows(df, [(1, 3, 2.0), (3, 3, 2.0)])
