"""Tests for the row sampling used to compute bin edges."""

from tallyhouse.models.bins import compute_bin_edges


def test_bin_edges_match_repartitioned_input_with_duplicate_and_null_keys(spark):
    df = spark.range(30_000).selectExpr("nullif(id % 12000, 7) AS key")
    df = df.selectExpr("key", "hash(key) / 7 AS a", "float(hash(key, 1) % 5) AS b")

    def repartition_and_sort(input_df):
        return input_df.repartition(3, "key").sortWithinPartitions("key")

    expected = compute_bin_edges(
        repartition_and_sort(df).selectExpr("a", "double(b) AS b"), 30_000
    )
    actual = compute_bin_edges(df, 30_000, ["a", "b"], repartition_and_sort)
    assert [len(edges) for edges in actual] == [31, 8]
    assert list(map(list, actual)) == list(map(list, expected))
