"""Jobs that build the customer training set from tables, files or documents, or incrementally."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.operators import training_set
from tallyhouse.operators.cleaning import drop_null_keys
from tallyhouse.operators.columns import existing_columns, select_columns
from tallyhouse.operators.customer_features import ROW_KEY
from tallyhouse.operators.documents import (
    flatten_customers,
    flatten_orders,
    get_latest_versions,
)
from tallyhouse.operators.order_facts import clean_orders
from tallyhouse.plans import exports
from tallyhouse.session import run_concurrently
from tallyhouse.sources.deliveries import read_document_deliveries
from tallyhouse.sources.json_documents import parse_documents
from tallyhouse.sources.outputs import OutputFolder
from tallyhouse.sources.storage import materialize
from tallyhouse.sources.tables import has_table, read_table
from tallyhouse.streaming.increments import IncrementalTrainingSet

TRAINING_SET = "training_set"


def build_training_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the training set: customers with order metrics, enrichment and repurchase target."""
    output = OutputFolder(spark, output_dir)
    return output.write_table(TRAINING_SET, training_set_rows(spark, data_dir))


def training_set_from_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the training set from order and customer CSV files and xlsx workbooks.

    Rejected files and records are written to the same output folder with a rejection reason.
    """
    output = OutputFolder(spark, output_dir)
    scans = (exports.scan_order_csv, exports.scan_customer_csv, exports.scan_workbooks)
    orders, customers, sheets = (
        df.drop("file_name", "sheet_row")
        for df in run_concurrently(
            spark, *(partial(s, spark, data_dir, output.root) for s in scans)
        )
    )
    training_df = training_set.build_training_set(orders, customers, sheets)
    return output.write_table(TRAINING_SET, training_df)


def document_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training set from the JSON feeds, using the latest version of each document."""

    def read_latest(
        table: str, flatten: Callable, key: str, *columns: str
    ) -> DataFrame:
        df = flatten(parse_documents(read_document_deliveries(spark, data_dir, table)))
        versions = drop_null_keys(df, [key]).select(
            key, "updated_at", "delivery_id", *columns
        )
        return get_latest_versions(versions, [key]).select(key, *columns)

    orders = read_latest(
        "order_docs",
        flatten_orders,
        "order_id",
        "customer_id",
        "created_at",
        "order_amount",
    )
    customers = read_latest(
        "customer_docs", flatten_customers, "customer_id", "name", "phone", "email"
    )
    facts = drop_null_keys(orders, ["customer_id"]).withColumnRenamed(
        "created_at", "order_date"
    )
    return training_set.build_training_set(facts, materialize(customers))


def merge_order_batch(
    spark: SparkSession, data_dir: str, output_dir: str, batch_id: str
) -> DataFrame:
    """Merge the orders in ``data_dir`` into the stored training set. Idempotent per ``batch_id``."""
    table = IncrementalTrainingSet(
        spark, OutputFolder(spark, output_dir).path("merged")
    )
    orders = clean_orders(read_table(spark, data_dir, "order_rows"))
    table.merge(batch_id, orders, *_read_customers_and_sheet(spark, data_dir))
    return table.read()


def merge_training_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_ends: Sequence[str] = ("2024-01-01", "2024-10-01"),
    keep_versions: int = 0,
) -> DataFrame:
    """Backfill the training set in batches, without rereading orders that are already merged.

    Orders are batched by update time: one batch up to each of the ascending ``batch_ends``,
    and one for the remaining orders. A rerun resumes after the last merged batch.
    A nonzero ``keep_versions`` limits how many of the versions written by this run are retained.
    """
    raw_orders = read_table(spark, data_dir, "order_rows")
    customers, sheet = _read_customers_and_sheet(spark, data_dir)
    folder = OutputFolder(spark, output_dir).path("merged")
    table = IncrementalTrainingSet(spark, folder, keep_versions)
    for batch_id, batch_filter in _iter_batch_filters(batch_ends):
        table.merge(
            batch_id, clean_orders(raw_orders.filter(batch_filter)), customers, sheet
        )
    metrics = [
        "total_orders",
        "total_spent",
        "avg_order_value",
        "last_order_date",
        "target",
    ]
    return select_columns(table.read(), [*ROW_KEY, *metrics], strict=False)


def training_set_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training set without writing it, for callers that need only some columns."""
    orders = clean_orders(read_table(spark, data_dir, "order_rows"))
    df = training_set.build_training_set(
        orders, *_read_customers_and_sheet(spark, data_dir)
    )
    key_cols = existing_columns(df, ROW_KEY)
    return select_columns(
        df, [*key_cols, *(name for name in df.columns if name not in key_cols)]
    )


def _iter_batch_filters(batch_ends: Sequence[str]) -> Iterator[tuple[str, Column]]:
    """Yield each batch's ID and filter, a simple range predicate that allows data skipping."""
    updated_at = col("updatedat")
    start = "the first order"
    start_filter = lit(True)
    for end in batch_ends:
        yield f"{start} to {end}", start_filter & (updated_at < end)
        start, start_filter = end, updated_at >= end
    yield f"from {start}", start_filter | updated_at.isNull()


def _read_customers_and_sheet(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame | None]:
    has_sheet = has_table(spark, data_dir, "sheet_rows")
    sheet = read_table(spark, data_dir, "sheet_rows") if has_sheet else None
    return read_table(spark, data_dir, "customer_rows"), sheet
