"""Test that histogram-based gradient boosting matches MLlib's predicted probabilities."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.wrapper import JavaEstimator
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif

from tallyhouse.models import boosting, trees
from tallyhouse.models.histograms import Tree, find_best_splits, summable
from tallyhouse.models.inputs import category_input
from tests.test_forests import make_training_rows


def test_histogram_boosting_matches_mllib_after_save_and_load(
    spark, monkeypatch, tmp_path
):
    train = make_training_rows(spark.range(25_000))
    shop = nullif(col("id") % 7, lit(0))
    label = (col("y") + coalesce(shop, lit(0)) / 9 + F.hash("id") / 2**31 > 0.9).cast(
        "int"
    )
    df = train.rows.withColumns({"y": label, "shop": shop.cast("string")})
    train = replace(train, rows=df, inputs=[*train.inputs, category_input("shop")])
    mllib_model = trees.train_boosted_classifier(train, trees=10)

    monkeypatch.setattr(trees, "_MLLIB_BOOSTING_ROWS", 0)
    monkeypatch.setattr(
        JavaEstimator, "_fit", lambda *_: pytest.fail("fitted by MLlib")
    )
    trees.train_boosted_classifier(train, trees=10).save(spark, str(tmp_path))
    model = trees.TreeModel.load(spark, str(tmp_path))

    scored_df = model.score(mllib_model.score(df, "expected"), "p")
    assert scored_df.filter("abs(p - expected) < 1e-9").count() == 25_000
    assert model.feature_importance() == pytest.approx(mllib_model.feature_importance())


def test_histogram_subtraction_produces_same_tree(spark, monkeypatch):
    rng = np.random.default_rng(4)
    count = 3000
    edges = [np.arange(7)] * 3
    bins = rng.integers(8, size=(3, count), dtype=np.uint8)
    is_positive = (bins[0] > 1) & (bins.sum(axis=0) + rng.normal(size=count) > 9)
    signed_labels = np.where(is_positive, 1, -1).astype(np.int8)
    expected = Tree()
    for _ in range(4):
        histogram = expected.histogram(
            expected.open_nodes, edges, [(bins, 1 + 2j * signed_labels)]
        )
        expected = expected.grown(find_best_splits(histogram, leaf_rows=1))

    rows_processed = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        boosting, "summable", lambda x, b: rows_processed.add(len(x)) or summable(x, b)
    )
    block_indices = np.split(np.arange(count), [1, 1000])
    blocks = [
        (bins[:, indices], signed_labels[indices], np.zeros(len(indices)))
        for indices in block_indices
    ]
    tree = boosting._fit_next_tree(
        spark.sparkContext.parallelize(blocks, 4), (), count, edges, 4
    )
    assert np.array_equal(tree.nodes, expected.nodes)
    assert count < rows_processed.value <= count + 3 * count / 2
