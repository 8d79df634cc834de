"""Jobs that score and segment customers by recency, frequency and monetary value (RFM)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.operators import customer_features as features
from tallyhouse.operators import order_facts
from tallyhouse.operators.columns import existing_columns, select_columns
from tallyhouse.operators.customer_features import ROW_KEY
from tallyhouse.plans.training_set import (
    TRAINING_SET,
    build_training_set,
    training_set_rows,
)
from tallyhouse.sources.outputs import OutputFolder
from tallyhouse.sources.storage import materialize
from tallyhouse.sources.tables import read_table

FEATURE_TABLE = "customer_features"

_RFM_COLUMNS = (
    "recency_days",
    "frequency",
    "monetary_value",
    "recency_score",
    "frequency_score",
    "monetary_score",
    "rfm_score",
)


def build_customer_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the training set and the feature table, and return each row's key and 14 features."""
    output = OutputFolder(spark, output_dir)
    training_set = build_training_set(spark, data_dir, output.root)
    non_key_columns = (name for name in training_set.columns if name not in ROW_KEY)
    return store_customer_features(spark, output.root).drop(*non_key_columns)


def store_customer_features(spark: SparkSession, output_dir: str) -> DataFrame:
    """Add features to the saved training set, then write the result and a segment summary."""
    output = OutputFolder(spark, output_dir)
    features_df = features.build_customer_features(output.read_table(TRAINING_SET))
    saved_df = output.write_table(FEATURE_TABLE, features_df)
    output.report_rows("loyalty_segments", features.summarize_segments(saved_df))
    return saved_df


def loyalty_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each loyalty segment."""
    return features.summarize_segments(_score_customers(spark, data_dir))


def recency_inverted_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's default segment and a variant that scores recent buyers higher."""
    recent_first_score = features.rfm_score(invert_recency=True)
    scored_df = _score_customers(spark, data_dir)
    return scored_df.select(
        *existing_columns(scored_df, ROW_KEY),
        "rfm_score",
        "loyalty_segment",
        recent_first_score.alias("recent_first_score"),
        features.loyalty_segment(recent_first_score).alias("recent_first_segment"),
    )


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores from approximate quintile boundaries, for datasets too large to sort."""
    measures = _customer_measures(spark, data_dir)
    key_columns = existing_columns(measures, ROW_KEY)
    return features.add_approx_rfm_scores(measures, key_columns).select(
        *key_columns, *_RFM_COLUMNS
    )


def loyalty_segments_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer RFM scores and loyalty segments within each store."""
    key_columns = ["containerid", "customer_id"]
    orders = order_facts.clean_store_orders(read_table(spark, data_dir, "order_rows"))
    metrics = materialize(order_facts.customer_order_metrics(orders, key_columns))
    measures = features.add_rfm_measures(metrics, within="containerid")
    measures = materialize(
        measures.select(*key_columns, "recency_days", "frequency", "monetary_value")
    )
    return _with_segment(features.add_rfm_scores(measures, within="containerid"))


def _customer_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    input_columns = [*ROW_KEY, "total_orders", "avg_order_value", "last_order_date"]
    projected_df = select_columns(
        training_set_rows(spark, data_dir), input_columns, strict=False
    )
    return features.add_rfm_measures(materialize(projected_df))


def _score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    measures = _customer_measures(spark, data_dir)
    return _with_segment(
        features.add_rfm_scores(measures, existing_columns(measures, ROW_KEY))
    )


def _with_segment(scored_df: DataFrame) -> DataFrame:
    return scored_df.withColumn(
        "loyalty_segment", features.loyalty_segment(col("rfm_score"))
    )
