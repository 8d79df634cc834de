"""Jobs for order cancellation analysis, feature preparation and model training."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from tallyhouse.functions.columns import look_up
from tallyhouse.models.cancellation import fit_cancellation_model
from tallyhouse.models.trees import TreeModel
from tallyhouse.operators import cancellations, encoding, imputation, splitting
from tallyhouse.operators.cancellations import LABEL, cancellation_label
from tallyhouse.operators.cleaning import (
    add_calendar_features,
    drop_unparseable,
    fill_constant,
    parse_numbers,
    parse_timestamps,
)
from tallyhouse.operators.columns import existing_columns, require_columns
from tallyhouse.operators.documents import flatten_customers, get_latest_documents
from tallyhouse.operators.evaluation import holdout_metrics, roc_auc
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.order_facts import deduplicate_orders
from tallyhouse.operators.profiling import count_nulls
from tallyhouse.plans.model_reports import report_classifier
from tallyhouse.session import run_concurrently
from tallyhouse.sources.deliveries import read_document_deliveries
from tallyhouse.sources.outputs import OutputFolder
from tallyhouse.sources.storage import materialize
from tallyhouse.sources.tables import read_table

MODEL = "cancellation_model"

_ORDER_CATEGORIES = ("containerid", "saleschannel", "version", "paymentmethod", "city")
_CUSTOMER_CATEGORIES = ("gender", "phone", "email")


def cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cancellation rate by order weekday and hour."""
    raw_df = parse_timestamps(read_table(spark, data_dir, "order_rows"), ["createdat"])
    orders = add_calendar_features(drop_unparseable(raw_df, ["createdat"]), "createdat")
    group_columns = ["order_day_of_week", "order_hour"]
    return (
        deduplicate_orders(orders, *group_columns, cancellation_label())
        .groupBy(group_columns)
        .agg(
            F.count("*").alias("order_count"),
            F.sum(LABEL).alias("cancelled_count"),
            avg(LABEL).alias("cancellation_rate"),
        )
    )


def cancellation_signal_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each numeric order attribute as a cancellation predictor."""
    score_columns = [
        "totalamount",
        "preparationtime",
        "deliverytime",
        "takeouttimeinseconds",
    ]
    raw_df = parse_numbers(read_table(spark, data_dir, "order_rows"), ["totalamount"])
    auc_df = roc_auc(
        deduplicate_orders(raw_df, *score_columns, cancellation_label()),
        LABEL,
        score_columns,
    )
    return auc_df.withColumnRenamed("column_name", "score_column")


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each order so that cancelled and non-cancelled classes have equal total weight."""
    return splitting.add_balanced_class_weights(
        _labelled_orders(spark, data_dir), LABEL
    )


def stratified_order_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out exactly 25% of the orders, stratified by the cancellation label."""
    return splitting.split_stratified(
        _labelled_orders(spark, data_dir), LABEL, ["order_id"]
    )


def imputation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each imputed column's fill value (median or mode) and null counts before and after."""
    impute_columns = [*cancellations.FILLED_BY_MEDIAN, *cancellations.FILLED_BY_MODE]
    raw_df = read_table(spark, data_dir, "order_rows")
    inputs = _materialize_inputs(
        raw_df.select("id", "customer", *existing_columns(raw_df, impute_columns)),
        data_dir,
    )
    return imputation.imputation_report(
        inputs,
        existing_columns(inputs, cancellations.FILLED_BY_MEDIAN),
        existing_columns(inputs, cancellations.FILLED_BY_MODE),
    )


def prepare_cancellation_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return labelled orders with customer attributes, imputed values and calendar features."""
    output = OutputFolder(spark, output_dir)
    return _impute_and_report(_labelled_inputs(spark, data_dir, output.root), output)


def cancellation_table_from_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the cancellation table from the latest order and customer documents.

    Documents that are malformed or have no id are quarantined with a rejection reason.
    """
    output = OutputFolder(spark, output_dir)

    def load_latest(
        source: str, flatten: Callable[[DataFrame], DataFrame], key: str
    ) -> DataFrame:
        scan = get_latest_documents(
            read_document_deliveries(spark, data_dir, source), flatten, key
        )
        return materialize(output.set_aside(source, scan))

    orders, customers = run_concurrently(
        spark,
        lambda: load_latest(
            "order_docs", cancellations.order_document_inputs, "order_id"
        ),
        lambda: load_latest("customer_docs", flatten_customers, "customer_id"),
    )
    customers = customers.withColumnsRenamed(
        {"customer_id": "id", "date_of_birth": "dateofbirth"}
    )
    inputs = cancellations.with_customer_attributes(
        orders.select("*", cancellation_label()), customers
    )
    imputed_df = _impute_and_report(materialize(inputs.drop("customer_id")), output)
    return output.write_table("cancellation_table", imputed_df)


def train_cancellation_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_fit_rows: int = 0,
) -> DataFrame:
    """Train, evaluate and save a gradient-boosted tree model that predicts order cancellations.

    Boosting makes about 300 passes over the training data. A nonzero ``max_fit_rows`` fits on a
    hash-based sample of roughly that many rows. All orders are still scored.
    """
    output = OutputFolder(spark, output_dir)
    inputs = _labelled_inputs(spark, data_dir, output.root)
    fit_result = fit_cancellation_model(inputs, max_fit_rows=max_fit_rows)
    fit_result.model.save(spark, output.path(MODEL))

    scored_df = fit_result.model.score(fit_result.rows, "probability")
    predictions = output.write_table(
        "cancellation_holdout",
        scored_df.select("order_id", LABEL, "is_test", "probability", "prediction"),
    )
    report_classifier(
        output, "cancellation", predictions, LABEL, "probability", ["order_id"]
    )
    return predictions


def cancellation_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the cancellation model and return its holdout confusion matrix, AUC and other metrics."""
    fit_result = fit_cancellation_model(_labelled_inputs(spark, data_dir))
    scored_df = fit_result.model.score(fit_result.rows, "probability")
    scored_df = materialize(
        scored_df.select(LABEL, "is_test", "probability", "prediction")
    )
    return holdout_metrics(scored_df, LABEL, "probability")


def saved_cancellation_model(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> TreeModel:
    """Load the saved model. If ``output_dir`` is None, train and save a new one first."""
    path = OutputFolder(spark, output_dir).path(MODEL)
    if output_dir is None:
        fit_cancellation_model(_labelled_inputs(spark, data_dir)).model.save(
            spark, path
        )
    return TreeModel.load(spark, path)


def one_hot_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a sparse one-hot encoding of the categorical order and customer columns.

    The mapping from indicator index to column and value is written to ``indicators``. Customers are
    encoded before the join, so phones and emails are looked up once per customer, not per order.
    """
    raw_df = read_table(spark, data_dir, "order_rows")
    orders = materialize(deduplicate_orders(raw_df, "customer", *_ORDER_CATEGORIES))
    customers = materialize(
        read_table(spark, data_dir, "customer_rows")
        .select(col("id").alias("customer"), *_CUSTOMER_CATEGORIES)
        .join(orders.select("customer").distinct(), "customer", "left_semi")
    )
    category_counts = encoding.count_categories(orders, _ORDER_CATEGORIES).union(
        encoding.count_categories(customers, _CUSTOMER_CATEGORIES)
    )
    codebook = encoding.Codebook(
        materialize(encoding.assign_category_codes(category_counts))
    )

    columns = [*_ORDER_CATEGORIES, *_CUSTOMER_CATEGORIES]
    *offsets, indicator_count = codebook.first_indicators(columns)
    offset = look_up(col("column_name"), dict(zip(columns, offsets, strict=True)), 0)
    mapping_df = codebook.codes.select(
        (offset + col("code")).alias("indicator"), "column_name", "value"
    )
    OutputFolder(spark, output_dir).write_table("indicators", mapping_df)

    encoded_df = skew_join(
        codebook.label_encode(orders, _ORDER_CATEGORIES).drop(*_ORDER_CATEGORIES),
        materialize(
            codebook.label_encode(customers, _CUSTOMER_CATEGORIES).drop(
                *_CUSTOMER_CATEGORIES
            )
        ),
        "customer",
    )
    return encoded_df.select(
        "order_id",
        lit(indicator_count).cast("bigint").alias("indicator_count"),
        encoding.set_indicators(columns, offsets),
    )


def _labelled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_df = read_table(spark, data_dir, "order_rows")
    return materialize(deduplicate_orders(raw_df, cancellation_label()))


def _labelled_inputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    raw_df = read_table(spark, data_dir, "order_rows", output_dir)
    require_columns(raw_df, ["status"], "the order export")
    return _materialize_inputs(raw_df, data_dir, output_dir)


def _materialize_inputs(
    raw_df: DataFrame, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    customers = read_table(raw_df.sparkSession, data_dir, "customer_rows", output_dir)
    return materialize(
        cancellations.build_cancellation_inputs(raw_df, customers).drop("customer_id")
    )


def _impute_and_report(inputs: DataFrame, output: OutputFolder) -> DataFrame:
    fill_values, null_counts = run_concurrently(
        output.spark,
        lambda: cancellations.compute_fill_values(inputs),
        count_nulls(inputs).collect,
    )
    null_report = [
        {"column": name, "before": count, "after": 0 if name in fill_values else count}
        for name, count in null_counts
    ]
    output.report("cancellation_missing_values", null_report)
    return fill_constant(inputs, fill_values)
