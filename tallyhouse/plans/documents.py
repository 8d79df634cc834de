"""Jobs that ingest, profile and normalize nested order and customer documents."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.operators import documents
from tallyhouse.operators.columns import literal_table
from tallyhouse.operators.document_structure import profile_json_paths
from tallyhouse.session import run_concurrently
from tallyhouse.sources.deliveries import read_document_deliveries
from tallyhouse.sources.json_documents import parse_documents
from tallyhouse.sources.outputs import OutputFolder
from tallyhouse.sources.storage import materialize


def ingest_order_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten each order document to one row. Malformed ones are flagged and quarantined as is."""
    return _ingest(spark, data_dir, output_dir, "order_docs", documents.flatten_orders)


def ingest_customer_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten each customer document to a row with one phone and email, flagging malformed ones."""
    return _ingest(
        spark, data_dir, output_dir, "customer_docs", documents.flatten_customers
    )


def flatten_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the items and selected options of all order documents into one table."""
    return documents.flatten_order_items(
        _read_parsed_documents(spark, data_dir, "order_docs")
    )


def profile_document_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the JSON paths in the documents with their types and occurrence counts."""
    order_profile, customer_profile = (
        profile_json_paths(read_document_deliveries(spark, data_dir, name)).select(
            lit(name).alias("source_table"), "*"
        )
        for name in ("order_docs", "customer_docs")
    )
    return order_profile.union(customer_profile)


def normalize_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as normalized tables and return each table's row and column counts.

    Each body is parsed once. Deliveries are not deduplicated, so the join keys are ``delivery_id``
    and array positions. Values with no matching column or an incompatible type are stored by JSON
    path in two additional tables. Malformed bodies are quarantined.
    """
    output = OutputFolder(spark, output_dir)
    tables = {
        **documents.normalize_orders(
            _read_parsed_documents(spark, data_dir, "order_docs")
        ),
        **documents.normalize_customers(
            _read_parsed_documents(spark, data_dir, "customer_docs")
        ),
    }
    run_concurrently(
        spark, *(partial(output.write_table, *table) for table in tables.items())
    )
    shapes = [(name, *output.read_report(f"{name}_shape").values()) for name in tables]
    return literal_table(
        spark, shapes, "table_name string, row_count bigint, column_count int"
    )


def _ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    source: str,
    flatten: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    flattened_df = materialize(flatten(_read_parsed_documents(spark, data_dir, source)))
    malformed_df = documents.filter_malformed_deliveries(flattened_df)
    OutputFolder(spark, output_dir).write_table(f"rejected_{source}", malformed_df)
    return flattened_df.drop("received_at", "body")


def _read_parsed_documents(
    spark: SparkSession, data_dir: str, source: str
) -> DataFrame:
    return parse_documents(read_document_deliveries(spark, data_dir, source))
