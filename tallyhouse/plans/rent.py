"""Rent prediction jobs: baselines, random forest training and request scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.models.rent import (
    fit_rent_model,
    predict_rent_quotes,
    validate_requests,
)
from tallyhouse.models.trees import MIN_LEAF_ROWS, REGRESSION_DEPTH, TreeModel
from tallyhouse.operators.cleaning import drop_null_keys
from tallyhouse.operators.columns import literal_table
from tallyhouse.operators.encoding import map_encode
from tallyhouse.operators.evaluation import regression_metrics, split_sizes
from tallyhouse.operators.joins import attach_scalar_row, skew_join
from tallyhouse.operators.least_squares import (
    linear_prediction,
    multiple_ols_fit,
    ols_fit,
)
from tallyhouse.operators.listings import RENT, RENT_PREDICTORS
from tallyhouse.operators.profiling import group_means
from tallyhouse.plans.listings import clean_listings
from tallyhouse.sources.outputs import OutputFolder
from tallyhouse.sources.storage import materialize
from tallyhouse.sources.tables import read_table

MODEL = "rent_model"

# Fixed category encodings for rent requests. The misspelling 'acept' matches the source data.
REQUEST_CODES = {
    "city": {
        "São Paulo": 0,
        "Rio de Janeiro": 1,
        "Belo Horizonte": 2,
        "Porto Alegre": 3,
        "Curitiba": 4,
        "Campinas": 5,
        "Brasília": 6,
    },
    "animal": {"acept": 1, "not acept": 0},
    "furniture": {"furnished": 1, "not furnished": 0},
}


def city_rent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an OLS regression of rent on area for each city."""
    listings = drop_null_keys(clean_listings(spark, data_dir), ["city"])
    return ols_fit(listings, "area", RENT, ["city"]).withColumnRenamed(
        "row_count", "listing_count"
    )


def rent_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an OLS regression of rent on all numeric listing features."""
    fit = multiple_ols_fit(clean_listings(spark, data_dir), RENT_PREDICTORS, RENT)
    return fit.withColumnRenamed("row_count", "listing_count")


def rent_baseline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate two per-city baselines for the rent model: mean rent and regression on area."""
    listings = drop_null_keys(clean_listings(spark, data_dir), ["city"]).select(
        "city", "area", RENT
    )
    city_fits = ols_fit(listings, "area", RENT, ["city"])
    city_stats = materialize(
        group_means(listings, "city", RENT).join(city_fits, "city", "left")
    )
    baselines = {
        "city_mean": col("mean_value"),
        "city_line": linear_prediction(col("area")),
    }
    metrics = regression_metrics(
        skew_join(listings, city_stats, "city"), RENT, baselines
    )
    return metrics.withColumnsRenamed(
        {"column_name": "baseline", "row_count": "listing_count"}
    )


def train_rent_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    depth: int = REGRESSION_DEPTH,
    leaf_rows: int = MIN_LEAF_ROWS,
) -> DataFrame:
    """Train and save the random forest rent model, and report metrics and feature importances.

    Actual and predicted rents are written to ``rent_holdout``; ``is_test`` flags holdout rows.
    """
    output = OutputFolder(spark, output_dir)
    listings = _distinct_listings(spark, data_dir, output.root)
    fitted = fit_rent_model(listings, depth=depth, leaf_rows=leaf_rows)
    fitted.model.save(spark, output.path(MODEL))

    predictions = fitted.model.predict(fitted.rows, "predicted_rent")
    saved_predictions = output.write_table(
        "rent_holdout", predictions.select("id", RENT, "is_test", "predicted_rent")
    )
    metrics = regression_metrics(
        saved_predictions.filter("is_test"), RENT, ["predicted_rent"]
    )
    output.report_rows("rent_metrics", metrics.drop("column_name"))
    output.report("rent_importance", fitted.model.feature_importance())
    return saved_predictions


def rent_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rent model's MAE, MSE and R squared on the holdout set."""
    fitted = fit_rent_model(_distinct_listings(spark, data_dir))
    predictions = fitted.model.predict(fitted.rows.filter("is_test"), "predicted_rent")
    metrics = regression_metrics(predictions, RENT, ["predicted_rent"]).select(
        "mae", "mse", "r2"
    )
    return attach_scalar_row(split_sizes(fitted.rows), metrics)


def rent_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the rent model's features by descending importance."""
    importances = fit_rent_model(
        _distinct_listings(spark, data_dir)
    ).model.feature_importance()
    rows = [(*item, rank) for rank, item in enumerate(importances.items(), start=1)]
    return literal_table(
        spark, rows, "feature string, importance double, importance_rank int"
    )


def rent_model_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each listing's rent before saving the model and after reloading it.

    The reloaded model receives its features in reverse order to show they are resolved by name.
    """
    path = OutputFolder(spark, output_dir).path(MODEL)
    listings = _distinct_listings(spark, data_dir)
    model = fit_rent_model(listings).model
    model.save(spark, path)

    before = model.predict(listings, "predicted_before")
    reordered = before.select(
        "id", RENT, "predicted_before", *reversed(model.input_names)
    )
    after = TreeModel.load(spark, path).predict(reordered, "predicted_after")
    return after.drop(*model.input_names)


def validate_rent_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each rent request against the eleven-field schema and list its invalid fields."""
    requests = read_table(spark, data_dir, "rent_requests").select("request_id", "body")
    return validate_requests(requests).distinct()


def encode_rent_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The categories of the valid requests in their fixed codes, with 0 for unknown values."""
    requests = validate_rent_requests(spark, data_dir).filter("is_valid")
    for column, codes in REQUEST_CODES.items():
        requests = map_encode(requests, column, codes)
    return requests.select(
        "request_id", *(f"{column}_code" for column in REQUEST_CODES)
    )


def quote_rent_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score valid requests with the saved rent model and return validation errors for the rest."""
    model = load_or_train_rent_model(spark, data_dir, output_dir)
    return predict_rent_quotes(model, validate_rent_requests(spark, data_dir))


def load_or_train_rent_model(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> TreeModel:
    """Load the model from ``output_dir``, or train and save one first if no directory is given."""
    path = OutputFolder(spark, output_dir).path(MODEL)
    if output_dir is None:
        fit_rent_model(_distinct_listings(spark, data_dir)).model.save(spark, path)
    return TreeModel.load(spark, path)


def _distinct_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    return materialize(
        clean_listings(spark, data_dir, output_dir).drop("total").distinct()
    )
