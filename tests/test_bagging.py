"""Test that the histogram-based random forest matches MLlib's splits and trains on every row."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.ml.wrapper import JavaEstimator
from pyspark.sql.functions import corr, lit

from tallyhouse.errors import ModelError
from tallyhouse.models import bagging, trees
from tallyhouse.models.bins import compute_bin_edges
from tallyhouse.models.forest import RegressionForest
from tallyhouse.models.histograms import (
    Tree,
    find_best_splits,
    empty_histogram,
    summable,
)
from tallyhouse.operators.splitting import SEED
from tests.support import collect_rows
from tests.test_forests import make_training_rows


@pytest.fixture
def from_bins(monkeypatch):
    """Force histogram-based training for any row count and fail on any MLlib fit."""
    monkeypatch.setattr(trees, "_MLLIB_FOREST_ROWS", 0)
    monkeypatch.setattr(
        JavaEstimator, "_fit", lambda *_: pytest.fail("fitted by MLlib")
    )


@pytest.mark.parametrize("count", [900, 30_000])
def test_histogram_tree_matches_mllib(spark, count):
    df = make_training_rows(spark.range(count, numPartitions=3)).rows
    features_df = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(
        df
    )
    estimator = DecisionTreeRegressor(
        labelCol="y", maxDepth=8, minInstancesPerNode=5, seed=SEED
    )
    mllib_model = estimator.fit(features_df)

    edges = compute_bin_edges(df.select("a", "b"), count)
    pdf = df.toPandas()
    tree = Tree()
    bins = np.array(list(map(np.searchsorted, edges, [pdf.a, pdf.b])), np.uint8)
    blocks = [(bins, 1 + 1j * summable(pdf.y.to_numpy(), 3 * count))]
    for _ in range(8):
        tree = tree.grown(
            find_best_splits(
                tree.histogram(tree.open_nodes, edges, blocks), leaf_rows=5
            )
        )
    forest = RegressionForest(
        [pa.Table.from_pylist([tree.flat(edges)])], predictionCol="flat"
    )
    predictions_df = forest.transform(mllib_model.transform(features_df))
    assert len(tree.nodes) == mllib_model.numNodes
    assert predictions_df.where("abs(flat - prediction) < 1e-9").count() == count


def test_forest_is_independent_of_partitioning_and_node_batching(
    spark, from_bins, monkeypatch
):
    train = make_training_rows(spark.range(1500))
    model = trees.train_forest_regressor(train, trees=5, depth=7)
    fitted_trees = model.stages.stages[2].trees
    assert len(set(map(tuple, fitted_trees["value"].to_pylist()))) == 5
    assert model.predict(train.rows, "p").agg(corr("p", "y")).first()[0] > 0.99
    assert list(model.feature_importance()) == ["a", "b"]

    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 3)
    monkeypatch.setattr(bagging, "_PATCH_NODES", 10)
    monkeypatch.setattr(bagging, "_JOB_NODES", 150)
    reversed_train = make_training_rows(spark.range(1499, -1, -1, 3))
    retrained_model = trees.train_forest_regressor(reversed_train, trees=5, depth=7)
    assert retrained_model.stages.stages[2].trees == fitted_trees


def test_bootstrap_samples_are_independent_and_match_input_size():
    count = 50_000
    row_hashes = np.random.default_rng(1).integers(2**64, size=count, dtype=np.uint64)
    blocks = [(np.arange(count)[None], np.ones(count), row_hashes)]
    sample_weights = np.zeros((30, count))
    for tree_index, tree_weights in enumerate(sample_weights):
        [((sampled_indices,), weights)] = bagging._bootstrap(blocks, tree_index)
        tree_weights[sampled_indices] = weights
    assert sample_weights.mean(axis=1) == pytest.approx(1, abs=0.02)
    assert np.cov(sample_weights) == pytest.approx(np.eye(30), abs=0.03)
    assert sample_weights.any(axis=0).all()


def test_constant_labels_produce_no_splits_and_infinite_labels_raise(spark, from_bins):
    train = make_training_rows(spark.range(3))
    model = trees.train_forest_regressor(
        replace(train, rows=train.rows.withColumn("y", lit(9)))
    )
    assert collect_rows(model.predict(train.rows, "p").select("p")) == [(9,)] * 3
    assert model.feature_importance() == {"a": 0, "b": 0}

    df = spark.range(3).selectExpr(
        "double(id) AS a", "double('inf') AS label", "id AS ticket"
    )
    with pytest.raises(ModelError, match="finite"):
        bagging.bagged_trees(df, 3, [np.array([0.5])], trees=1, depth=1, leaf_rows=1)


def test_histogram_forest_save_load_preserves_predictions(spark, from_bins, tmp_path):
    train = make_training_rows(spark.range(300))
    model = trees.train_forest_regressor(train, trees=4, depth=3)
    model.save(spark, str(tmp_path))
    loaded = trees.TreeModel.load(spark, str(tmp_path))
    assert collect_rows(loaded.predict(train.rows, "p")) == collect_rows(
        model.predict(train.rows, "p")
    )


def test_split_search_on_wide_level_does_not_copy_histogram():
    rng = np.random.default_rng(2)
    histogram = 1 + 1j * rng.integers(-9, 9, (2000, 11, 32))
    tracemalloc.start()
    splits = find_best_splits(histogram, leaf_rows=5)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < histogram.nbytes / 4
    assert all(
        split == find_best_splits(histogram[n : n + 1], 5)[0]
        for n, split in enumerate(splits)
    )


def test_histogram_buffer_is_reusable_across_node_batches():
    bins = np.random.default_rng(3).integers(8, size=(3, 90), dtype=np.uint8)
    edges = [range(7)] * 3
    blocks = [(bins, 1 + 1j * bins.sum(axis=0))]
    tree = Tree()
    buffer = empty_histogram(9, edges)
    for _ in range(3):
        tree = tree.grown(
            find_best_splits(
                tree.histogram(tree.open_nodes, edges, blocks), leaf_rows=1
            )
        )
    for nodes in (tree.open_nodes[:3], tree.open_nodes[3:]):
        expected = tree.histogram(nodes, edges, blocks)
        nonzero_mask, weights, sums = bagging._flush_histogram(
            tree.histogram(nodes, edges, blocks, buffer)
        )
        assert np.array_equal(nonzero_mask, np.packbits(expected != 0))
        assert np.array_equal(weights + 1j * sums, expected[expected != 0])
        assert not buffer.any()
