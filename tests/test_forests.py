"""Tests for training, saving and scoring large random forests in a compact, lossless format."""

from dataclasses import replace

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import RandomForestRegressor
from pyspark.ml.wrapper import JavaEstimator
from pyspark.sql import functions as F
from pyspark.sql.functions import col, corr, lit

from tallyhouse.errors import ModelError
from tallyhouse.models import trees
from tallyhouse.models.forest import RegressionForest, flat_trees
from tallyhouse.models.inputs import number_input
from tests.support import assert_same_rows, auc, collect_rows


def make_training_rows(ids_df):
    a, b, noise = (F.hash("id", lit(salt)) / 2**31 for salt in range(3))
    df = ids_df.select("id", a * 1e-9, b * 1e12, a + b * b + noise / 10).toDF(
        "id", "a", "b", "y"
    )
    return trees.TrainingRows(df, ["id"], "y", [number_input("a"), number_input("b")])


@pytest.mark.parametrize("depth", [0, 9])
def test_flat_tree_predictions_match_mllib_exactly(spark, depth):
    df = make_training_rows(spark.range(600)).rows
    features_df = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(
        df
    )
    mllib_model = RandomForestRegressor(
        labelCol="y", numTrees=7, maxDepth=depth, seed=1
    ).fit(features_df)
    flat_model = RegressionForest([flat_trees(mllib_model)], predictionCol="flat")
    assert (
        flat_model.transform(mllib_model.transform(features_df))
        .where("flat = prediction")
        .count()
        == 600
    )
    assert list(flat_model.featureImportances) == pytest.approx(
        mllib_model.featureImportances.toArray()
    )


def test_forest_saves_one_row_per_tree_and_fails_to_load_if_incomplete(spark, tmp_path):
    train = make_training_rows(spark.range(300))
    model = trees.train_forest_regressor(train, trees=6, depth=5)
    model.save(spark, str(tmp_path))
    data_path = str(next((tmp_path / "stages").glob("2_*")) / "data")
    saved_trees = spark.read.parquet(data_path).toArrow()
    assert len(saved_trees) == 6
    loaded = trees.TreeModel.load(spark, str(tmp_path))
    assert collect_rows(loaded.predict(train.rows, "p")) == collect_rows(
        model.predict(train.rows, "p")
    )

    spark.createDataFrame(saved_trees[:5]).write.mode("overwrite").parquet(data_path)
    with pytest.raises(ModelError, match="incomplete"):
        trees.TreeModel.load(spark, str(tmp_path))


@pytest.fixture
def fitted_sizes(monkeypatch):
    """Force batched training on small inputs and record each MLlib fit's tree and row counts."""
    sizes, original_fit = [], JavaEstimator._fit

    def record_and_fit(estimator, df):
        sizes.append((estimator.getNumTrees(), df.count()))
        return original_fit(estimator, df)

    monkeypatch.setattr(JavaEstimator, "_fit", record_and_fit)
    monkeypatch.setattr(trees, "_TASK_BYTES", 200_000)
    return sizes


def test_large_forest_trains_deterministic_tree_batches_on_full_dataset(
    spark, fitted_sizes
):
    train = make_training_rows(spark.range(1500))
    model = trees.train_forest_regressor(train, trees=21)
    assert sorted(fitted_sizes) == [(10, 1500), (11, 1500)]
    assert len(set(map(tuple, model.stages.stages[2].trees["value"].to_pylist()))) == 21
    predictions = model.predict(train.rows, "p")
    assert predictions.agg(corr("p", "y")).first()[0] > 0.99

    reversed_model = trees.train_forest_regressor(
        make_training_rows(spark.range(1499, -1, -1, 3)), trees=21
    )
    assert_same_rows(reversed_model.predict(train.rows, "p"), collect_rows(predictions))


def test_batched_classifier_weights_all_trees_equally(spark, fitted_sizes, tmp_path):
    train = make_training_rows(spark.range(1500))
    train = replace(
        train, rows=train.rows.withColumn("y", (col("y") > 0.6).cast("int"))
    )
    trees.train_forest_classifier(train, trees=51, depth=4).save(spark, str(tmp_path))
    assert sorted(fitted_sizes) == [(25, 1500), (26, 1500)]

    model = trees.TreeModel.load(spark, str(tmp_path))
    scored = model.score(train.rows, "p").toPandas()
    assert auc(scored.y, scored.p) > 0.95
    row = scored.iloc[abs(scored.p - 0.5).argmin()]
    all_trees = [tree for batch in model.stages.stages[2:] for tree in batch.trees]
    probabilities = [
        tree.predictProbability(Vectors.dense(row.a, row.b))[1] for tree in all_trees
    ]
    assert row.p == pytest.approx(sum(probabilities) / 51)
    assert sum(model.feature_importance().values()) == pytest.approx(1)


def test_flat_tree_predictions_match_pipeline_without_vector_assembly(
    spark, monkeypatch
):
    train = make_training_rows(spark.range(300))
    model = trees.train_forest_regressor(train, trees=3, depth=6)
    expected = collect_rows(
        model.stages.transform(train.rows).select("id", "_prediction")
    )
    monkeypatch.setattr(
        VectorAssembler, "_transform", lambda *_: pytest.fail("built vectors")
    )
    assert collect_rows(model.predict(train.rows, "p").select("id", "p")) == expected
