"""Streaming jobs. Each maintains a table in ``output_dir`` and returns it.

Rerun a job with the same folder to resume from its checkpoint. Watermarks are not used because
late rows must never be dropped. Jobs that derive each row from a single record are stateless:
redeliveries are deduplicated by the table's key.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tallyhouse.models.rent import predict_rent_quotes, validate_requests
from tallyhouse.operators import order_facts, sales
from tallyhouse.operators.cancellations import INPUT_SOURCES, build_cancellation_inputs
from tallyhouse.operators.cleaning import drop_unparseable
from tallyhouse.operators.documents import (
    VERSION_ORDER,
    flatten_orders,
    get_latest_versions,
)
from tallyhouse.plans.cancellation import saved_cancellation_model
from tallyhouse.plans.rent import load_or_train_rent_model
from tallyhouse.sources.json_documents import parse_documents
from tallyhouse.sources.outputs import OutputFolder
from tallyhouse.sources.tables import read_table
from tallyhouse.streaming.keyed_table import BATCH_COLUMN, KeyedTable
from tallyhouse.streaming.redeliveries import deduplicate_stream
from tallyhouse.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    read_stream,
    run_stream,
)

_MONTHLY_TOTALS_SCHEMA = """
    sales_month date, channel string, order_count bigint, revenue double, priced_orders bigint
"""
_LATEST_ORDER_SCHEMA = """
    order_id string, delivery_id bigint, customer_id string, status string, channel string,
    created_at timestamp_ntz, updated_at timestamp_ntz, order_amount double
"""
_REJECTED_DELIVERY_SCHEMA = (
    "delivery_id bigint, received_at timestamp_ntz, body string, reason string"
)
_QUOTE_SCHEMA = """
    request_id bigint, sent_at timestamp_ntz, is_valid boolean, failed_fields string,
    predicted_rent double
"""
_RISK_SCHEMA = "order_id bigint, customer_id bigint, probability double, prediction int"


def stream_customer_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Update per-customer order metrics as raw orders arrive."""
    orders = order_facts.clean_orders(read_stream(spark, data_dir, "order_rows", pace))
    metrics = order_facts.customer_order_metrics(orders)
    output = OutputFolder(spark, output_dir)
    schema = metrics.schema.toDDL()
    table = KeyedTable(
        output, "customer_metrics", schema, ["customer_id"], expire=pace.expire
    )
    run_stream(metrics, table.upsert, table.checkpoint, pace)
    return table.read()


def stream_monthly_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain revenue totals by month and channel, deduplicating redelivered orders."""
    output = OutputFolder(spark, output_dir)
    key = ["sales_month", "channel"]
    table = KeyedTable(
        output, "monthly_revenue", _MONTHLY_TOTALS_SCHEMA, key, expire=pace.expire
    )

    def update_totals(new_orders: DataFrame, batch_id: int) -> None:
        table.add(sales.monthly_totals(new_orders, ["channel"]), batch_id)

    orders = order_facts.clean_orders(read_stream(spark, data_dir, "order_rows", pace))
    dated_orders = drop_unparseable(orders.drop("customer_id"), ["order_date"])
    # The totals only need the month, which compresses better in the shuffle than a full timestamp.
    monthly_orders = dated_orders.withColumn("order_date", sales.sales_month())
    run_stream(
        deduplicate_stream(monthly_orders, "order_id"),
        update_totals,
        table.checkpoint,
        pace,
    )
    return sales.with_mean_ticket(table.read())


def stream_order_upserts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Upsert the latest version of each order, handling late, duplicate and malformed documents.

    Deliveries that are malformed or have no order ID are written to ``rejected_deliveries``.
    """
    output = OutputFolder(spark, output_dir)
    orders = KeyedTable(
        output,
        "latest_orders",
        _LATEST_ORDER_SCHEMA,
        ["order_id"],
        VERSION_ORDER,
        expire=pace.expire,
    )
    rejects = _open_rejected_deliveries_table(output, pace.expire)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            rejects.upsert(batch.filter("reason IS NOT NULL"), batch_id)
            orders.upsert(
                get_latest_versions(batch.filter("reason IS NULL"), ["order_id"]),
                batch_id,
            )
        finally:
            batch.unpersist()

    deliveries = read_stream(spark, data_dir, "order_docs", pace).withColumn(
        "text", col("body")
    )
    is_missing_id = col("order_id").isNull()
    reason = when(~col("is_valid"), "not one JSON object").when(
        is_missing_id, "no order id"
    )
    parsed_deliveries = flatten_orders(parse_documents(deliveries, "text")).select(
        *orders.columns,
        "received_at",
        when(is_missing_id, col("body")).alias("body"),
        reason.alias("reason"),
    )
    run_stream(parsed_deliveries, upsert_batch, orders.checkpoint, pace)
    return orders.read()


def read_rejected_order_deliveries(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the raw deliveries rejected by ``stream_order_upserts``, with the rejection reason."""
    return _open_rejected_deliveries_table(OutputFolder(spark, output_dir)).read()


def stream_rent_quotes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Validate and score incoming rent requests, keeping the first result for each request."""
    model = load_or_train_rent_model(spark, data_dir, output_dir)
    requests = validate_requests(read_stream(spark, data_dir, "rent_requests", pace))
    table = _open_first_write_wins_table(
        OutputFolder(spark, output_dir),
        "rent_quotes",
        _QUOTE_SCHEMA,
        "request_id",
        pace,
    )

    # Join the model's categories per micro-batch so skewed keys can be detected and redistributed.
    def score_batch(batch: DataFrame, batch_id: int) -> None:
        table.upsert(predict_rent_quotes(model, batch.distinct()), batch_id)

    run_stream(requests, score_batch, table.checkpoint, pace)
    return table.read()


def stream_cancellation_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Score incoming orders for cancellation risk, keeping the first score for each order."""
    model = saved_cancellation_model(spark, data_dir, output_dir)
    output = OutputFolder(spark, output_dir)
    table = _open_first_write_wins_table(
        output, "cancellation_risk", _RISK_SCHEMA, "order_id", pace
    )

    # Join per micro-batch to use the latest customer data and detect and redistribute skewed keys.
    def score_batch(raw_orders: DataFrame, batch_id: int) -> None:
        customers = read_table(raw_orders.sparkSession, data_dir, "customer_rows")
        inputs = build_cancellation_inputs(raw_orders, customers)
        table.upsert(model.score(inputs, "probability"), batch_id)

    # Prune columns up front: each pass over a micro-batch reads all stream columns, used or not.
    orders = read_stream(spark, data_dir, "order_rows", pace).select(*INPUT_SOURCES)
    run_stream(orders, score_batch, table.checkpoint, pace)
    return table.read()


def _open_rejected_deliveries_table(
    output: OutputFolder, expire: bool = False
) -> KeyedTable:
    return KeyedTable(
        output,
        "rejected_deliveries",
        _REJECTED_DELIVERY_SCHEMA,
        ["delivery_id"],
        expire=expire,
    )


def _open_first_write_wins_table(
    output: OutputFolder, name: str, schema: str, key: str, pace: StreamOptions
) -> KeyedTable:
    return KeyedTable(
        output, name, schema, [key], [-col(BATCH_COLUMN)], expire=pace.expire
    )
