"""The three models beat their baselines on held-out rows and survive a save/load round trip."""

import math
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from tallyhouse.errors import InputError, MissingColumnsError, ModelError
from tallyhouse.models.cancellation import fit_cancellation_model
from tallyhouse.models.categories import fit_target_encoding
from tallyhouse.models.inputs import category_input, number_input
from tallyhouse.models.rent import fit_rent_model
from tallyhouse.models.trees import TrainingRows, TreeModel, train_forest_regressor
from tallyhouse.plans import (
    listings,
    rent,
    repurchase,
)
from tests.support import read_rows, collect_rows


def assert_stratified_quarter(scored, label_col):
    test_pdf = scored[scored.is_test]
    assert len(test_pdf) == math.ceil(len(scored) / 4)
    assert (
        abs(test_pdf[label_col].sum() - len(test_pdf) * scored[label_col].mean()) <= 1
    )


def test_reloaded_model_gives_identical_predictions(spark, odd_dir):
    predictions = collect_rows(rent.rent_model_roundtrip(spark, odd_dir))
    assert len(predictions) == len(
        {listing["id"] for listing in read_rows(odd_dir, "listings")}
    )
    assert all(
        before is not None and before == after for *_, before, after in predictions
    )


def test_constant_features_have_zero_importance(spark, odd_dir):
    ranked = collect_rows(
        rent.rent_feature_importance(spark, odd_dir).orderBy("importance_rank")
    )
    assert ranked == sorted(ranked, key=lambda row: (-row[1], row[0]))
    assert [rank for *_, rank in ranked] == list(range(1, 12))
    assert {"bathroom", "parking_spaces"} <= {
        name for name, score, _ in ranked if score == 0
    }


def test_rent_model_fits_with_only_two_listings(spark, odd_dir):
    listings_df = (
        listings.clean_listings(spark, odd_dir).where("rent_amount = 900").distinct()
    )
    fitted = fit_rent_model(listings_df.orderBy("id").limit(2), trees=20)
    assert collect_rows(fitted.model.predict(fitted.rows, "rent").select("rent")) == [
        (900,),
        (900,),
    ]


def test_model_learns_rare_categories_of_high_cardinality_feature(spark, tmp_path):
    # The 127 large stores carry no signal. Of the 873 small ones, every other one always cancels.
    row_id = col("id")
    store = when(row_id < 12_700, row_id % 127).otherwise(127 + row_id % 873)
    cancelled = pmod(when(store < 127, F.hash("id")).otherwise(store), lit(2))
    orders = spark.range(12_700 + 873 * 16).select(
        "id", store.cast("string"), cancelled
    )
    fitted = fit_cancellation_model(
        orders.toDF("order_id", "containerid", "is_cancelled"), trees=3
    )
    fitted.model.save(spark, str(tmp_path))

    scored = TreeModel.load(spark, str(tmp_path)).score(fitted.rows, "p")
    small_store_orders = scored.where("is_test AND order_id >= 12700").toPandas()
    assert (
        small_store_orders.prediction == small_store_orders.is_cancelled
    ).mean() > 0.99


def test_target_encoding_does_not_leak_labels_of_singleton_categories(spark):
    df = spark.range(500).select(
        "id", col("id").cast("string").alias("name"), F.hash("id")
    )
    encoder, encoded = fit_target_encoding(
        df.toDF("id", "name", "y"), ["name"], "y", ["id"]
    )
    assert encoder.codes.where("code != 0").count() == 500
    assert collect_rows(encoded.select("name").distinct()) == [(0.0,)]


def test_model_fitted_on_sample_scores_all_rows(spark):
    store_id = col("id").cast("string")
    orders = spark.range(4000).select("id", store_id, col("id") % 2)
    orders = orders.toDF("order_id", "containerid", "is_cancelled")
    fitted = fit_cancellation_model(orders, trees=1, max_fit_rows=300)
    assert 200 < fitted.model.effects.codes.count() < 400
    assert (
        fitted.model.score(fitted.rows, "p").where("p BETWEEN 0 AND 1").count() == 4000
    )


def test_categories_with_sql_syntax_are_treated_as_literals(spark, tmp_path):
    names = ["it's", "${spark.app.name}", "__THIS__", "back\\slash"]
    rows = [(n, names[n % 4], float(n % 4)) for n in range(80)]
    train_df = spark.createDataFrame(rows, "id int, name string, y double")
    inputs = [category_input("name", fill="__THIS__"), number_input("id")]
    fitted = train_forest_regressor(
        TrainingRows(train_df, ["id"], "y", inputs), trees=1
    )
    fitted.save(spark, str(tmp_path))

    model = TreeModel.load(spark, str(tmp_path))
    new_df = spark.createDataFrame(
        [(0, name) for name in [*names, None]], "id int, name string"
    )
    assert [row.y for row in model.predict(new_df, "y").collect()] == [0, 1, 2, 3, 2]
    with pytest.raises(MissingColumnsError, match="name"):
        model.predict(new_df.drop("name"), "y")

    shutil.rmtree(next((tmp_path / "stages").glob("2_*")) / "data")
    with pytest.raises(ModelError, match="unreadable"):
        TreeModel.load(spark, str(tmp_path))


def test_missing_model_raises_model_error(spark, odd_dir, tmp_path):
    with pytest.raises(ModelError, match="no saved model"):
        rent.quote_rent_requests(spark, odd_dir, tmp_path)


@pytest.mark.parametrize("count", [4, 51])
def test_contact_list_rejects_out_of_range_count(spark, odd_dir, count):
    with pytest.raises(InputError, match="5 to 50"):
        repurchase.top_repurchase_contacts(spark, odd_dir, count=count)
