"""Train/test splits, class weights, scaling, encoding and quality metrics."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.errors import InputError, MissingColumnsError
from tallyhouse.operators import encoding, scaling, splitting
from tallyhouse.plans import repurchase, repurchase_sql
from tallyhouse.plans.cancellation import stratified_order_split
from tallyhouse.plans.listings import label_encode_listings, listing_holdout_split
from tallyhouse.sources.outputs import OutputFolder
from tests.support import (
    assert_same_rows,
    collect_column,
    read_rows,
    collect_rows,
    run_sql,
)


def test_order_split_is_stratified_with_exact_test_size(spark, data_dir):
    labels = {
        o["id"]: int(o["status"] == "CANCELED")
        for o in read_rows(data_dir, "order_rows")
    }
    split = collect_rows(stratified_order_split(spark, data_dir))
    assert sorted(row[:2] for row in split) == sorted(labels.items())
    test_counts = Counter(label for _, label, is_test in split if is_test)
    assert test_counts.total() == math.ceil(len(labels) / 4)
    assert (
        abs(test_counts[1] - test_counts.total() * sum(labels.values()) / len(labels))
        <= 0.5
    )


def test_listing_split_has_exact_test_size(spark, data_dir):
    ids = {listing["id"] for listing in read_rows(data_dir, "listings")}
    split = collect_rows(listing_holdout_split(spark, data_dir))
    assert sorted(key for key, _ in split) == sorted(ids)
    assert sum(is_test for _, is_test in split) == math.ceil(len(ids) / 5)


def test_random_split_is_partition_independent_and_unbiased_by_key(spark):
    def summarize_test_split(df):
        test_df = splitting.split_random(df, ["id"], test=0.07).filter("is_test")
        return test_df.agg(F.count("*"), F.sum("id")).first()

    count, id_sum = summarize_test_split(spark.range(3_000_000, numPartitions=7))
    assert count == 210_000
    assert id_sum / count == pytest.approx(1_500_000, rel=0.01)
    assert summarize_test_split(spark.range(2_999_999, -1, -1, numPartitions=3)) == (
        count,
        id_sum,
    )


@pytest.mark.parametrize(
    "labels, held_out",
    [([], []), ([1], [1]), ([0, 0, 1, 1], [0]), ([0, 0, 1, 1, 1], [0, 1])],
)
def test_stratified_split_allocates_by_largest_remainder_then_lowest_label(
    table, labels, held_out
):
    split = splitting.split_stratified(
        table("id int, y int", enumerate(labels)), "y", ["id"]
    )
    assert collect_column(split.filter("is_test"), "y", "y") == held_out


def test_rejects_null_and_high_cardinality_labels(spark, table):
    with pytest.raises(InputError, match="null"):
        splitting.split_stratified(table("id int, y int", [(1, None)]), "y", ["id"])
    with pytest.raises(InputError, match="hardly classes"):
        splitting.add_balanced_class_weights(spark.range(1000), "id")


def test_class_weights_balance_the_classes(table):
    weighted = splitting.add_balanced_class_weights(
        table("y int", [(0,), (0,), (0,), (1,)]), "y"
    )
    assert collect_column(weighted, "class_weight", "y") == pytest.approx(
        [2 / 3] * 3 + [2]
    )


def test_scaling_uses_population_stddev_of_training_data(table):
    schema = "x double, constant double"
    train_df = table(schema, [(1.0, 0.1), (2.0, 0.1), (3.0, 0.1)])
    scaler_params = scaling.fit_scaler(train_df, train_df.columns)
    scaled = scaling.standard_scale(
        table(schema, [(3.0, 0.1), (0.0, 1.1)]), scaler_params
    )
    assert_same_rows(scaled, [(math.sqrt(1.5), 0.0), (-math.sqrt(6), 1.0)])


def test_saved_scaler_params_reproduce_scaled_features(spark, odd_dir, tmp_path):
    standardized = repurchase.standardize_repurchase_features(spark, odd_dir, tmp_path)
    matrix = spark.createDataFrame(run_sql(repurchase_sql.FEATURE_MATRIX, odd_dir))
    rescaled = scaling.standard_scale(
        matrix, repurchase.load_scaler_params(spark, tmp_path)
    )
    assert_same_rows(rescaled.drop("label"), collect_rows(standardized))


def test_feature_matrix_requires_label_column(table):
    with pytest.raises(MissingColumnsError, match="is_active"):
        scaling.build_feature_matrix(table("id int", []), "is_active", ["id"])


def test_saved_codebook_encodes_new_records(spark, odd_dir, tmp_path):
    label_encode_listings(spark, odd_dir, tmp_path)
    codebook = encoding.Codebook(
        OutputFolder(spark, tmp_path).read_table("listing_codes")
    )
    new_df = spark.sql(
        "VALUES ('not acept'), ('Acept'), ('unseen'), (NULL) AS later(animal)"
    )
    assert_same_rows(
        codebook.label_encode(new_df, ["animal"]),
        [("not acept", 2), ("Acept", 0), ("unseen", None), (None, None)],
    )


def test_one_hot_indices_are_ordered_by_column_then_value(table):
    df = table("a string, b string", [("y", "x"), ("x", None), (None, None), ("", "x")])
    encoded = encoding.Codebook.fit(df, ["a", "b"]).one_hot_encode(df, ["b", "a"])
    assert_same_rows(
        encoded.drop("b"), [("y", [0, 3]), ("x", [2]), (None, []), ("", [0, 1])]
    )
