"""Jobs that train the repurchase model and rank customers by propensity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tallyhouse.errors import InputError
from tallyhouse.models.holdout import FitResult
from tallyhouse.models.repurchase import LABEL, fit_repurchase_model, repurchase_matrix
from tallyhouse.models.trees import TreeModel
from tallyhouse.operators.cleaning import format_phones
from tallyhouse.operators.columns import select_by_type, select_columns
from tallyhouse.operators.customer_features import build_customer_features, row_key
from tallyhouse.operators.evaluation import holdout_metrics, top_fraction_rate
from tallyhouse.operators.joins import attach_scalar_row
from tallyhouse.operators.ranking import rank_average, top_rows
from tallyhouse.operators.scaling import ScalerParams, fit_scaler, standard_scale
from tallyhouse.plans import loyalty
from tallyhouse.plans.customers import CONTACT_COLUMNS
from tallyhouse.plans.model_reports import report_classifier
from tallyhouse.plans.training_set import training_set_rows
from tallyhouse.sources.outputs import OutputFolder
from tallyhouse.sources.storage import materialize

MODEL = "repurchase_model"
SCALER_PARAMS = "repurchase_scales"
SCORES = "repurchase_scores"
CONTACT_LIST_LENGTHS = range(5, 51)


def repurchase_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repurchase label and numeric features, excluding columns that leak the label."""
    training_set = training_set_rows(spark, data_dir)
    string_cols = set(select_by_type(training_set, "string").columns) - set(
        row_key(training_set)
    )
    return repurchase_matrix(
        build_customer_features(materialize(training_set.drop(*string_cols)))
    )


def standardize_repurchase_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Scale features to zero mean and unit variance, saving the scaler parameters for new data."""
    matrix = materialize(repurchase_feature_matrix(spark, data_dir).drop("label"))
    scaler_params = fit_scaler(matrix, matrix.drop(*row_key(matrix)).columns)
    serialized_params = {
        name: params._asdict() for name, params in scaler_params.items()
    }
    OutputFolder(spark, output_dir).report(SCALER_PARAMS, serialized_params)
    return standard_scale(matrix, scaler_params)


def load_scaler_params(spark: SparkSession, output_dir: str) -> dict[str, ScalerParams]:
    """Load the ``standard_scale`` parameters saved by ``standardize_repurchase_features``."""
    serialized_params = OutputFolder(spark, output_dir).read_report(SCALER_PARAMS)
    return {name: ScalerParams(**params) for name, params in serialized_params.items()}


def train_repurchase_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the features, then train, evaluate and save the active-customer classifier."""
    output = OutputFolder(spark, output_dir)
    loyalty.build_customer_features(spark, data_dir, output.root)
    return store_repurchase_model(spark, output.root)


def repurchase_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout confusion matrix, classification metrics, AUC and top-decile rate."""
    matrix = materialize(repurchase_feature_matrix(spark, data_dir))
    key = row_key(matrix)
    fitted = fit_repurchase_model(matrix, "label", key)
    scored = fitted.model.score(fitted.rows, "propensity")
    scored = materialize(
        scored.select(*key, "label", "is_test", "propensity", "prediction")
    )
    top_decile = top_fraction_rate(
        scored.filter("is_test"), "label", ["propensity"], key
    )
    metrics = holdout_metrics(scored, "label", "propensity")
    return attach_scalar_row(metrics, top_decile.select("top_count", "top_rate"))


def score_repurchase_propensity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score and rank every customer with the saved repurchase model.

    ``output_dir`` points to a previous training run. If omitted, a model is trained first.
    """
    scores = store_repurchase_scores(
        spark, _ensure_model_folder(spark, data_dir, output_dir).root
    )
    return scores.select(
        *row_key(scores), LABEL, "propensity", "prediction", "propensity_rank"
    )


def top_repurchase_contacts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, count: int = 10
) -> DataFrame:
    """Return contacts for the top ``count`` (5 to 50) customers by the saved model's propensity."""
    if count not in CONTACT_LIST_LENGTHS:
        raise InputError(f"the list length must be from 5 to 50, not {count}")
    scored = _score_stored_features(_ensure_model_folder(spark, data_dir, output_dir))
    key = row_key(scored)
    output_cols = [*key, "propensity", "total_orders", *CONTACT_COLUMNS]
    # The join suffixes the customer's name column when the enrichment sheet also has one.
    contacts = select_columns(
        scored.withColumnRenamed("name_x", "name"), output_cols, strict=False
    )
    top_contacts = top_rows(
        contacts, [desc("propensity"), *key], count, "list_position"
    )
    return (
        format_phones(top_contacts) if "phone" in top_contacts.columns else top_contacts
    )


def store_repurchase_model(spark: SparkSession, output_dir: str) -> DataFrame:
    """Train on the stored feature table, save the model and report its holdout metrics."""
    output = OutputFolder(spark, output_dir)
    fitted = _fit_and_save(output)
    key = row_key(fitted.rows)
    scored = fitted.model.score(fitted.rows, "propensity").select(
        *key, col("label").alias(LABEL), "is_test", "propensity", "prediction"
    )
    saved_predictions = output.write_table("repurchase_holdout", scored)
    report_classifier(output, "repurchase", saved_predictions, LABEL, "propensity", key)
    return saved_predictions


def store_repurchase_scores(spark: SparkSession, output_dir: str) -> DataFrame:
    """Score the stored feature table with the saved model and write the ranked scores."""
    output = OutputFolder(spark, output_dir)
    scored = _score_stored_features(output)
    output_cols = [
        *row_key(scored),
        "loyalty_segment",
        LABEL,
        "target",
        "propensity",
        "prediction",
    ]
    scores = materialize(select_columns(scored, output_cols, strict=False))
    return output.write_table(
        SCORES, rank_average(scores, "propensity", "propensity_rank")
    )


def _fit_and_save(output: OutputFolder) -> FitResult:
    matrix = repurchase_matrix(output.read_table(loyalty.FEATURE_TABLE))
    fitted = fit_repurchase_model(matrix, "label", row_key(matrix))
    fitted.model.save(output.spark, output.path(MODEL))
    return fitted


def _score_stored_features(output: OutputFolder) -> DataFrame:
    model = TreeModel.load(output.spark, output.path(MODEL))
    return model.score(output.read_table(loyalty.FEATURE_TABLE), "propensity")


def _ensure_model_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> OutputFolder:
    """Return the given training run's folder, or train into a new one if ``output_dir`` is None."""
    output = OutputFolder(spark, output_dir)
    if output_dir is None:
        loyalty.build_customer_features(spark, data_dir, output.root)
        _fit_and_save(output)
    return output
