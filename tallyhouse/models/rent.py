"""Rent model training, request validation and scoring."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bround, col, when

from tallyhouse.errors import ModelError
from tallyhouse.models.holdout import FitResult
from tallyhouse.models.inputs import category_input, number_input
from tallyhouse.models.trees import TrainingRows, TreeModel, train_forest_regressor
from tallyhouse.operators.cleaning import drop_null_keys
from tallyhouse.operators.columns import require_columns
from tallyhouse.operators.imputation import compute_medians
from tallyhouse.operators.listings import RENT, RENT_PREDICTORS, TEXT_COLUMNS
from tallyhouse.operators.splitting import split_random
from tallyhouse.operators.validation import validate_records
from tallyhouse.sources.schemas import RENT_REQUEST_SCHEMA

_KEY = ["id"]


def fit_rent_model(listings: DataFrame, **forest_params) -> FitResult:
    """Fit a random forest on 80% of the materialized, deduplicated listings that have a rent.

    Category encodings and imputation medians are learned from the training split only.
    ``forest_params`` is passed to ``train_forest_regressor``.
    """
    require_columns(
        listings, [*_KEY, RENT, *RENT_PREDICTORS, *TEXT_COLUMNS], "the listings table"
    )
    labelled_df = drop_null_keys(listings, [RENT])
    if len(labelled_df.select(*_KEY).take(2)) < 2:
        raise ModelError("the rent model needs at least two listings with a rent")
    split_df = split_random(labelled_df, _KEY, test=0.2)
    train_df = split_df.filter("NOT is_test")

    medians = compute_medians(train_df, RENT_PREDICTORS)
    inputs = [
        *(number_input(name, medians.get(name, 0.0)) for name in RENT_PREDICTORS),
        *map(category_input, TEXT_COLUMNS),
    ]
    return FitResult(
        train_forest_regressor(
            TrainingRows(train_df, _KEY, RENT, inputs), **forest_params
        ),
        split_df,
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Replace each request's JSON body with its validation result and eleven typed fields."""
    return validate_records(requests, RENT_REQUEST_SCHEMA)


def predict_rent_quotes(model: TreeModel, validated_df: DataFrame) -> DataFrame:
    """Replace the features with ``predicted_rent``, rounded to cents (null for invalid requests)."""
    rounded_rent = when(col("is_valid"), bround("predicted_rent", 2))
    quotes_df = model.predict(validated_df, "predicted_rent").withColumn(
        "predicted_rent", rounded_rent
    )
    return quotes_df.drop(*model.input_names)
