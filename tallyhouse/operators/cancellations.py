"""Cancellation model features available at order creation, and the cancellation label."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyhouse.operators.cleaning import (
    add_calendar_features,
    customer_age,
    parse_as,
    parse_numbers,
    parse_timestamps,
)
from tallyhouse.operators.columns import (
    existing_columns,
    rename_columns,
    require_columns,
    select_columns,
)
from tallyhouse.operators.imputation import compute_medians, compute_modes
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.order_facts import deduplicate_orders
from tallyhouse.session import run_concurrently
from tallyhouse.sources.json_documents import document_field, select_fields
from tallyhouse.sources.schemas import ORDER_DOCUMENT_SCHEMA

CANCELLED_STATUS = "CANCELED"
LABEL = "is_cancelled"

# Only these columns are model inputs. The order's status, identifiers, names, raw dates and audit
# fields would either leak the label or fail to generalize to other orders.
_ORDER_INPUTS = (
    "containerid",
    "saleschannel",
    "version",
    "preparationtime",
    "takeouttimeinseconds",
    "totalamount",
    "deliverytime",
    "paymentmethod",
    "city",
)
# Raw order columns that the model inputs are derived from.
INPUT_SOURCES = ("id", "customer", "createdat", *_ORDER_INPUTS)
INPUTS = (
    *_ORDER_INPUTS,
    "gender",
    "customer_status",
    "customer_age",
    "order_day_of_week",
    "order_hour",
    "order_month",
)
FILLED_BY_MEDIAN = ("totalamount", "deliverytime")
FILLED_BY_MODE = ("paymentmethod", "city", "gender")


def cancellation_label(
    status_col: str = "status", value: str = CANCELLED_STATUS
) -> Column:
    """Return ``is_cancelled``: 1 for an exact status match, otherwise 0 (including for null)."""
    return col(status_col).eqNullSafe(value).cast("int").alias(LABEL)


def build_cancellation_inputs(raw_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Build one row per order with ``order_id``, ``customer_id``, unimputed inputs and the label.

    An input or the label is omitted if its source column is missing.
    """
    require_columns(raw_orders, ["id", "customer"], "the order export")
    require_columns(customers, ["id"], "the customer table")

    label_cols = [cancellation_label()] if "status" in raw_orders.columns else []
    parsed_df = parse_numbers(
        raw_orders, existing_columns(raw_orders, FILLED_BY_MEDIAN)
    )
    parsed_df = parse_timestamps(parsed_df, existing_columns(parsed_df, ["createdat"]))
    source_cols = existing_columns(parsed_df, ["createdat", *_ORDER_INPUTS])
    customer_id = col("customer").alias("customer_id")
    orders = deduplicate_orders(parsed_df, customer_id, *source_cols, *label_cols)
    return with_customer_attributes(orders, customers, raw_orders.select(customer_id))


def order_document_inputs(documents: DataFrame) -> DataFrame:
    """Extract model inputs from parsed order documents, using the flat export's column names."""
    order = document_field(ORDER_DOCUMENT_SCHEMA)
    fields = {
        "order_id": order["id"],
        "customer_id": order["customer"]["id"],
        "status": order["status"],
        "createdat": order["createdAt"],
        "updated_at": order["updatedAt"],
        "containerid": order["containerId"],
        "saleschannel": order["salesChannel"],
        "version": order["version"],
        "preparationtime": order["delivery"]["preparationTime"],
        "takeouttimeinseconds": order["takeOutTimeInSeconds"],
        "totalamount": order["total"]["orderAmount"],
        "paymentmethod": order["payments"]["methods"][0]["method"],
        "city": order["delivery"]["deliveryAddress"]["city"],
    }
    return select_fields(documents, documents.drop("document").columns, fields)


def with_customer_attributes(
    orders: DataFrame, customers: DataFrame, join_keys_df: DataFrame | None = None
) -> DataFrame:
    """Enrich typed orders with customer attributes and calendar features, then select the inputs.

    ``join_keys_df`` is an optional, cheaper source of the orders' ``customer_id`` values, used
    to detect hot keys.
    """
    attrs_df = select_columns(
        customers, ["id", "gender", "dateofbirth", "status"], strict=False
    )
    attrs_df = rename_columns(
        attrs_df, {"id": "customer_id", "status": "customer_status"}
    )
    df = skew_join(orders, attrs_df, "customer_id", left_keys=join_keys_df)

    if "createdat" in df.columns:
        df = add_calendar_features(df, "createdat")
        if "dateofbirth" in df.columns:
            df = customer_age(
                parse_as(df, "dateofbirth date"), "dateofbirth", "createdat"
            )
    return select_columns(df, ["order_id", "customer_id", *INPUTS, LABEL], strict=False)


def compute_fill_values(inputs: DataFrame) -> dict[str, float | str]:
    """Compute the medians and modes used to impute missing inputs."""
    medians, modes = run_concurrently(
        inputs.sparkSession,
        lambda: compute_medians(inputs, existing_columns(inputs, FILLED_BY_MEDIAN)),
        lambda: compute_modes(inputs, existing_columns(inputs, FILLED_BY_MODE)),
    )
    return medians | modes
