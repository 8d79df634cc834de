"""Order cancellation classifier."""

from pyspark.sql import DataFrame

from tallyhouse.models.holdout import FitResult, hold_out_quarter
from tallyhouse.models.inputs import category_input, number_input
from tallyhouse.models.trees import TrainingRows, train_boosted_classifier
from tallyhouse.operators.cancellations import INPUTS, LABEL, compute_fill_values
from tallyhouse.operators.columns import select_by_type, select_columns

_KEY = ["order_id"]
# Sentinel below every valid value of the non-imputed features, so a split can isolate nulls.
_MISSING_VALUE = -1.0


def fit_cancellation_model(orders: DataFrame, **boosting_params) -> FitResult:
    """Fit boosted trees on 75% of the materialized output of ``build_cancellation_inputs``.

    Fill values and category encodings are learned from the training split only.
    ``boosting_params`` is passed to ``train_boosted_classifier``.
    """
    split_df = hold_out_quarter(orders, LABEL, _KEY)
    train_df = split_df.filter("NOT is_test")
    features_df = select_columns(train_df, INPUTS, strict=False)
    fill_values = compute_fill_values(features_df)
    categorical_cols = select_by_type(features_df, "string").columns
    inputs = [
        (
            category_input(name, fill_values.get(name))
            if name in categorical_cols
            else number_input(name, fill_values.get(name, _MISSING_VALUE))
        )
        for name in features_df.columns
    ]
    model = train_boosted_classifier(
        TrainingRows(train_df, _KEY, LABEL, inputs), **boosting_params
    )
    return FitResult(model, split_df)
